"""Readers and writers: the catalog tables, the file store and the result tables."""

from earshot.sources.catalog import SCHEMAS, Catalog, SchemaMismatch, read_catalog, read_table

__all__ = ["SCHEMAS", "Catalog", "SchemaMismatch", "read_catalog", "read_table"]
