"""Storage of the latest-state table: one row per purchase, one copy per covered date.

A copy lives in ``<state>/through_date=YYYY-MM-DD.v<version>/`` and holds, for every
purchase, its newest history row dated on or before that day (business fields
and the row's date; source times are not kept because prior state never lends
them). A run of day D reads the copy through D - 1 and writes the copy through
D, so no copy is read and overwritten by the same run, and a rerun of day D
finds the same input. A rebuild of past days leaves a note, ``rebuilt_from=``, that
outdates older copies from its first day on; rebuilds must therefore name the state
folder as daily runs do. Copies are never removed here: keep as many as the reruns
you plan need, and drop older ones with your storage tooling.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from purchase_analytics.sources.schemas import BUSINESS_COLUMNS, SNAPSHOT_SCHEMA
from purchase_analytics.sources.tables import as_date, path_exists

STATE_COLUMNS = ["purchase_id", "snapshot_date", *BUSINESS_COLUMNS]
STATE_SCHEMA = T.StructType([T.StructField(f.name, f.dataType, True)
                             for f in SNAPSHOT_SCHEMA.fields if f.name in STATE_COLUMNS])


def _listed(spark: SparkSession, state: str, prefix: str) -> list[tuple[dt.date, int]]:
    """(date, version) of the entries named ``<prefix>=<date>.v<version>`` (a listing, no data read)."""
    if not path_exists(spark, state):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(state)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    pattern = re.compile(rf"^{prefix}=(\d{{4}}-\d{{2}}-\d{{2}})\.v(\d+)$")
    found = (pattern.match(status.getPath().getName()) for status in fs.listStatus(root))
    return [(dt.date.fromisoformat(m[1]), int(m[2])) for m in found if m]


def current_copies(spark: SparkSession, state: str) -> dict[dt.date, int]:
    """The version of each date's copy that still agrees with the history."""
    copies: dict[dt.date, int] = {}
    for day, version in _listed(spark, state, "through_date"):
        copies[day] = max(version, copies.get(day, 0))
    rebuilds = _listed(spark, state, "rebuilt_from")
    return {day: version for day, version in copies.items()
            if not any(start <= day and later > version for start, later in rebuilds)}


def state_copy_path(state: str, through, version: int) -> str:
    return f"{state.rstrip('/')}/through_date={as_date(through).isoformat()}.v{version}"


def state_dates(spark: SparkSession, state: str) -> list[dt.date]:
    """Dates that have a copy which can be read."""
    return sorted(current_copies(spark, state))


def next_version(spark: SparkSession, state: str) -> int:
    return 1 + max((v for prefix in ("through_date", "rebuilt_from")
                    for _, v in _listed(spark, state, prefix)), default=0)


def outdate_copies(spark: SparkSession, state: str, start) -> int:
    """Note that history is being rebuilt from ``start`` on: no older copy through ``start`` or
    later is read again. Returns the version under which the rebuild stores its own copy."""
    version = next_version(spark, state)
    note = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        f"{state.rstrip('/')}/rebuilt_from={as_date(start).isoformat()}.v{version}")
    note.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(note, False).close()
    return version


def read_state(spark: SparkSession, state: str, through) -> DataFrame | None:
    """The copy through ``through``, or None when there is none that agrees with the history.

    Only the exact date is accepted: an older copy would miss the rows written
    since, and a newer one would include rows of the days being rebuilt.
    """
    version = current_copies(spark, state).get(as_date(through))
    if version is None:
        return None
    return spark.read.schema(STATE_SCHEMA).parquet(state_copy_path(state, through, version))


def write_state(df: DataFrame, state: str, through, version: int | None = None) -> None:
    """Write the copy through ``through``, as a new version unless one is given."""
    version = next_version(df.sparkSession, state) if version is None else version
    df.select(*STATE_COLUMNS).write.parquet(state_copy_path(state, through, version))
