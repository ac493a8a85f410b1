"""DataFrame-to-DataFrame operators: documents, change detection, bulk, index, text."""
