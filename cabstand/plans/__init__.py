"""Batch jobs and reports, one package per subject area.

Each module has two kinds of functions. Those that take DataFrames or stores implement the logic.
Those that take ``(spark, data_dir)`` run it on a directory of snapshot tables (see
:mod:`cabstand.sources.snapshots`) and write any persisted data to a scratch directory. Each
package's ``sql`` module computes the same results in DuckDB SQL, as an independent check.
"""
