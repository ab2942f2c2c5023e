"""barsmith: Spark-native analytics for intraday market bars (OHLCV).

The package turns per-symbol JSON price feeds into typed bars, ingests them in
batch or through Structured Streaming into a store partitioned by symbol and
month with idempotent upserts, and answers dashboard questions (latest price,
change, period high and low, moving averages, chart series) for every symbol
in one distributed job.

Layout:
    functions/  column expressions (bar ids, time parsing, number coercion, money)
    sources/    readers and writers: tables, topic logs, feed documents
    operators/  DataFrame -> DataFrame building blocks
    plans/      complete jobs that read tables from a folder and return results
    streaming/  the Structured Streaming ingest
"""

__version__ = "0.1.0"
