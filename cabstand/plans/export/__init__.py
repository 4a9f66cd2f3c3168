"""Exactly-once export of trips to a downstream system, with delivery verification."""
