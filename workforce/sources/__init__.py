"""Reading and writing the HR tables."""

from workforce.sources.tables import (distinct_rows, load_tables, read_table, unique_by_key,
                                      write_table)

__all__ = ["distinct_rows", "load_tables", "read_table", "unique_by_key", "write_table"]
