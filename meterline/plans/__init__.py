"""Complete jobs: each reads named tables from a data folder (``<name>.parquet``)
and returns, or writes and reads back, one report."""
