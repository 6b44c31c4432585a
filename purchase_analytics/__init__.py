"""Purchase analytics on Spark.

Revenue rankings over purchase lines, a date-partitioned daily purchase history
consolidated from three asynchronous event feeds, and reports, data-quality checks
and streaming jobs over that history. Everything is expressed with Spark's
DataFrame, SQL and Structured Streaming APIs so that Catalyst plans the work.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
