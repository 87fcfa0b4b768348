"""Input tables: declared schemas and loaders."""

from tabula.sources.tables import SCHEMAS, Source, Tables, open_tables, read_table, schema_of

__all__ = ["SCHEMAS", "Source", "Tables", "open_tables", "read_table", "schema_of"]
