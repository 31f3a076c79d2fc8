"""Table schemas, readers and batch ingestion."""
