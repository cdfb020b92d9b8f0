"""Reading input tables and writing results."""

from campaignlens.sources.tables import read_table, read_tables, SchemaMismatch

__all__ = [
    "read_table", "read_tables", "SchemaMismatch",
    
]
