"""Readers for the catalogue tables, the saved sync state and a JDBC source."""

from docweave.sources.catalog import Catalog, check_schema, land_sources, read_declared
from docweave.sources.state import (
    DEFAULT_WATERMARK, SOURCES, next_run_id, offsets_map, resume_offsets, ts_literal,
)

__all__ = [
    "Catalog", "check_schema", "read_declared", "DEFAULT_WATERMARK", "SOURCES",
    "next_run_id", "offsets_map", "resume_offsets", "ts_literal",
]
