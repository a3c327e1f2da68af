"""The study's batch jobs, one module per subject area. Each `*_sql` module holds the equivalent DuckDB queries."""
