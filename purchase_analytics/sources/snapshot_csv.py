"""The semicolon CSV dialect of the history's example export.

UTF-8 with a byte-order mark, a header, ``;`` separators, dates as
``dd/MM/yyyy``, timestamps as ``yyyy-MM-dd'T'HH:mm:ssX`` in UTC, lower-case
booleans, ``.`` decimals and NULL as an empty field. Readers trim surrounding
spaces of bare fields, so text with surrounding white space (raw statuses such as
``' PAID'``), separators, quotes or line breaks is written in double quotes and
survives the round trip.

Each row is formatted with Spark expressions and written as plain text, because
Spark's CSV writer neither quotes text for its surrounding spaces nor keeps blank
lines. The first row of a partition brings the header of its file, so the write
stays parallel; an export without rows has no header. Since rows may span lines,
one task reads a whole file: reads are as parallel as there are files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from purchase_analytics.functions.scalars import utc_iso_seconds
from purchase_analytics.sources.schemas import SNAPSHOT_SCHEMA

SEPARATOR = ";"
DATE_FORMAT = "dd/MM/yyyy"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"
BOM = "﻿"


def _quoted(text: Column) -> Column:
    """Text as a CSV field: quoted (quotes doubled) when it needs it."""
    needs = text.rlike(r'[;"\n\r]|^\s|\s$|^$|^[\x00-\x20]|[\x00-\x20]$')
    return F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))) \
        .otherwise(text)


def _field(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        text = F.date_format(c, DATE_FORMAT)
    elif isinstance(dtype, T.TimestampType):
        text = utc_iso_seconds(c)
    elif isinstance(dtype, T.BooleanType):
        text = F.lower(c.cast("string"))
    elif isinstance(dtype, T.StringType):
        text = _quoted(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def write_csv(df: DataFrame, path: str, schema: T.StructType = SNAPSHOT_SCHEMA) -> None:
    """Write ``df`` (with ``schema``'s columns) as CSV files in the example's dialect."""
    header = BOM + SEPARATOR.join(f.name for f in schema.fields)
    line = F.concat_ws(SEPARATOR, *[_field(f.name, f.dataType) for f in schema.fields])
    # The lower 33 bits of this id count the rows of a partition, and each partition is one file.
    is_first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    (df.select(F.concat(F.when(is_first, f"{header}\n").otherwise(""), line).alias("value"))
     .write.mode("overwrite").option("maxRecordsPerFile", 0).text(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType = SNAPSHOT_SCHEMA) -> DataFrame:
    """Read CSV files of the example's dialect with ``schema``, trimming surrounding spaces."""
    return (spark.read.schema(schema).option("header", True).option("sep", SEPARATOR)
            .option("multiLine", True).option("lineSep", "\n")
            # A stand-in for bare empty fields, which tells NULL from quoted empty text.
            .option("nullValue", "\0null\0").option("emptyValue", "")
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
            .option("dateFormat", DATE_FORMAT).option("timestampFormat", TIMESTAMP_FORMAT)
            .option("encoding", "UTF-8").option("mode", "FAILFAST").csv(path))
