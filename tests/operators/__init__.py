"""Tests of the DataFrame algorithms, mostly against brute-force reference implementations."""
