"""Scans and sinks: Parquet tables, landed CSV snapshots and vendor frames."""
