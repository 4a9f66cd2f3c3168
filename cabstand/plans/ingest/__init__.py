"""Ingest monthly raw files into the trip table via the staging area."""
