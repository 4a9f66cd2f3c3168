"""Data quality audits of the rows that the load rejects and accepts."""
