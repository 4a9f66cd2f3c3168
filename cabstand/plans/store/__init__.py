"""Trip store tables, maintenance jobs and read queries."""
