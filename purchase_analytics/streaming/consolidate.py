"""Keep the daily purchase history current as feed files arrive.

Each micro-batch only says which landing days received new rows. The batch
then rebuilds, in one pass, every day from the earliest of those days through
the newest day already in the history (later days carry state from earlier
ones, so they change too), reading whole days from the feeds and prior state
from the history partitions before that day (or from the latest-state copy
through the day before, when a state folder is given and holds that copy).
Nothing is dropped for lateness and no watermark is needed; a replayed batch
recomputes the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.plans.consolidation import backfill
from purchase_analytics.sources.history_store import partition_dates
from purchase_analytics.sources.tables import as_date
from purchase_analytics.streaming.feeds import feed_stream


def consolidate_stream(spark: SparkSession, purchases: str, items: str, extra: str, target: str,
                       checkpoint: str, mode: str = "changes", max_files: int | None = None,
                       state: str | None = None) -> None:
    """Consume all available feed files and refresh every history day they affect.

    ``purchases``, ``items`` and ``extra`` are file-stream locations (folders or
    globs) that are also read as batch sources for the rebuild; ``target`` is the
    history table, which also supplies prior state; ``state`` is an optional
    latest-state table folder kept current alongside it.
    """
    days = None
    for path, name in ((purchases, "purchase_feed"), (items, "item_feed"), (extra, "extra_info_feed")):
        part = feed_stream(spark, path, name, max_files).select("transaction_date")
        days = part if days is None else days.unionByName(part)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        bounds = batch.agg(F.min("transaction_date").alias("lo"),
                           F.max("transaction_date").alias("hi")).first()
        if bounds is None or bounds.lo is None:
            return
        written = [d for d in partition_dates(spark, target) if d >= as_date(bounds.lo)]
        end = max([as_date(bounds.hi), *written])
        backfill(spark, purchases, items, extra, target, target, bounds.lo, end, mode, state)

    query = (days.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
