"""Reading inputs and writing tables: Parquet tables, GTFS files, landing and table sinks."""
