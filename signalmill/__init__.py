"""signalmill: social-feed enrichment, author profiling and signal scoring on Spark.

Landed Hacker News and Reddit responses are decoded into one post table, each post is
tagged with its top keywords, posts are grouped into per-round author profiles, and
authors and posts are scored. Results are merged into keyed tables, ranked, exported
as CSV and published as JSON messages, in batch or with Structured Streaming.

Every operator is a function from DataFrames to a DataFrame built from Spark's own
expressions; only the modules under ``sinks`` and the jobs in ``plans`` and
``streaming`` write anything.
"""

__version__ = "0.1.0"
