"""docweave: keep nested, search-ready film documents in sync with normalised tables.

The library reads a film catalogue kept as six relational tables, finds what changed since
the last saved offsets, rebuilds the affected documents with DataFrame joins and
aggregations, analyses their text the way the search index does, and writes them to a
keyed document table or a bulk-index payload, as a batch job or a Structured Streaming
query. Every function takes and returns DataFrames so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
