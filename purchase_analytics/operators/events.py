"""Per-key choice of the latest event and removal of identical resends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purchase_analytics.functions.scalars import event_order


def last_row_per_key(df: DataFrame, keys: Sequence[str], ts: Column, event_id: Column) -> DataFrame:
    """The whole latest row of each key: latest time, NULL times last, ties by larger id.

    ``max_by`` over a struct of the row keeps the row whole, so a NULL in the
    winning event overrides earlier values of the same key. It aggregates
    partially before the shuffle, so a key with very many events still sends
    one row per input partition.
    """
    payload = [c for c in df.columns if c not in keys]
    order = event_order(ts, event_id, *[F.col(c) for c in payload])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload]).select(*df.columns)


def drop_resent(df: DataFrame, arrival_col: str = "transaction_date") -> DataFrame:
    """One row per set of rows equal in every column but the arrival column.

    NULL equals NULL in the grouping, so exact resends collapse; the kept row has
    the earliest arrival. The aggregation is partial before the shuffle.
    """
    content = [c for c in df.columns if c != arrival_col]
    return df.groupBy(*content).agg(F.min(arrival_col).alias(arrival_col)).select(*df.columns)
