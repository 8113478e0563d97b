"""Sources and sinks for edge-list text files, score text files and Parquet tables with upsert support."""
