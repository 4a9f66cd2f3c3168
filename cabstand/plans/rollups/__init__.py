"""Materialized daily rollups and the queries built on them."""
