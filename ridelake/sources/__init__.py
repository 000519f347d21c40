"""Sources and sinks: raw tables, file formats, catalog tables, JDBC and the output workspace."""

from ridelake.sources.raw import RawTables, read_raw
from ridelake.sources.workspace import checkpoint_dir, output_dir, output_path, table_path

__all__ = ["RawTables", "read_raw", "checkpoint_dir", "output_dir", "output_path", "table_path"]
