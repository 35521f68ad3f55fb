"""Jobs that write tables: feed ingestion, batch merges and the report jobs."""
