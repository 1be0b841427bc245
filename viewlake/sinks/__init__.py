"""Data sinks: partitioned lake tables with append, overwrite and merge support."""
