"""Reading and writing tables: Parquet inputs, headed CSV, timestamped exports."""
from tablecast.sources.tables import read_table

__all__ = [ "read_table"]
