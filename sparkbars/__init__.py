"""sparkbars: daily price-series analytics on Spark.

The package turns landed vendor frames and CSV snapshot files into typed price
tables, derives returns and per-instrument indicators (RSI, momentum, rolling
volatility), keeps a keyed feature table current, checks the data for nulls,
duplicate keys, calendar gaps and staleness, and answers the latest-snapshot
and history questions a dashboard asks.  Every operator is a function from
DataFrames to a DataFrame so that Catalyst sees one plan per job.

Layout:
    functions/  column expressions (weekday arithmetic, cell parsing, names)
    sources/    table scans, snapshot and vendor-frame readers, CSV sinks
    operators/  returns, features, quality checks, serving views, upsert
    plans/      end-to-end jobs that read, compute and write
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
