"""Table schemas, storage locations, and ingestion jobs for CSV files and directory trees."""
