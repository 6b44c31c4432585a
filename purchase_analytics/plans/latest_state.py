"""Prior state from the latest-state table instead of the whole history.

Every day's consolidation needs each touched purchase's newest earlier row.
Looking it up in the history reads every earlier partition, a cost that grows
with days times purchases. The latest-state table holds one row per purchase,
so a daily run reads a table proportional to the number of purchases, and
Spark matches it to the day's purchases without shuffling it whenever it finds
the day's key set small enough to broadcast.

After each run the next copy is the previous copy without the purchases the
run wrote, plus each written purchase's newest written row: an anti-join and a
union, followed by one full rewrite of the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_analytics.plans.reports import latest_version
from purchase_analytics.sources.schemas import SNAPSHOT_COLUMNS
from purchase_analytics.sources.state_store import STATE_COLUMNS
from purchase_analytics.sources.tables import as_date


def latest_state(history: DataFrame, through) -> DataFrame:
    """Each purchase's newest history row dated on or before ``through``: builds a first copy."""
    rows = history.filter(F.col("snapshot_date") <= F.lit(as_date(through)))
    return latest_version(rows.select(*STATE_COLUMNS))


def seeds_from_state(state: DataFrame, keys: DataFrame | None, start, mode: str) -> DataFrame:
    """Seed rows for a run starting at ``start`` from the copy through ``start - 1``.

    ``changes`` takes the touched purchases' rows, ``full`` every row, and
    ``adjacent`` only rows dated the day before ``start`` (the copy's row is the
    newest one, so it is that day's row exactly when the purchase has one).
    """
    rows = state
    if mode == "adjacent":
        rows = rows.filter(F.col("snapshot_date") == F.lit(as_date(start) - dt.timedelta(days=1)))
    if keys is not None:
        rows = rows.join(keys, "purchase_id", "left_semi")
    return rows.select(*[F.col(c) if c in STATE_COLUMNS else F.lit(None).cast("timestamp").alias(c)
                         for c in SNAPSHOT_COLUMNS])


def refresh_state(previous: DataFrame, written: DataFrame) -> DataFrame:
    """The next copy: ``previous`` with the purchases in ``written`` replaced by their newest written row.

    ``written`` holds the history rows of the rebuilt days, all later than
    every row of ``previous``.
    """
    fresh = latest_version(written.select(*STATE_COLUMNS))
    kept = previous.select(*STATE_COLUMNS).join(fresh.select("purchase_id"), "purchase_id", "left_anti")
    return kept.unionByName(fresh)
