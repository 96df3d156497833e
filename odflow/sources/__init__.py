"""Sources and sinks: Parquet layers and the delivered delimited text feed."""

from odflow.sources.tables import read_layer, read_table, table_path, write_layer

__all__ = ["read_layer", "read_table", "table_path", "write_layer"]
