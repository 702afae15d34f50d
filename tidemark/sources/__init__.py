"""Sources: Parquet tables, text and CSV feeds, bounded replays as streams, generators."""
