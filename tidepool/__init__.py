"""tidepool: configuration-driven data loading on Spark.

An import is described once (source folder and file pattern, column mapping,
staging and destination tables, quality rules, load method, deduplication
key).  Each run parses the landed file on executors, maps it onto the target
schema, tags it with a run id, stages it, checks the data-quality rules,
gates the load and then replaces or appends to the destination while
dropping keys the destination already holds.  Everything is expressed with
DataFrames, Spark SQL and Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
