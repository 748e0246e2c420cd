"""Comma-separated extract files read into typed raw rows.

Extracts have one header line, fields separated by commas, no quoting (a
quote is an ordinary character), an empty field for NULL and CRLF or LF line
ends.  Lines are read whole and split with column expressions, so a
line with too few or too many fields is rejected instead of being padded or
cut, and every value is typed by the declared schema (``conform``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.schemas import RAW_SCHEMAS
from tributary.sources.conform import conform


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Rows of an extract for ``table``: typed columns, ``accepted`` and ``reason``.

    The first line of each file is its header, whatever it says; fields are
    bound by their position.  A line whose field count differs from the schema is rejected
    with reason ``field_count``; other rejects come from ``conform``.
    """
    names = [f.name for f in RAW_SCHEMAS[table].fields]
    # A separator and a quote that no line holds keep every line in one column.
    whole = spark.read.schema("value string").csv(path, header=True, sep="\x01", quote="", escape="")
    # The reader ends lines at CRLF as well as at LF, so no field holds a carriage return.
    lines = whole.select(F.split("value", ",", -1).alias("fields"))
    fields = F.col("fields")
    as_text = lines.select(
        (F.size(fields) != len(names)).alias("_bad_count"),
        *[F.nullif(F.try_element_at(fields, F.lit(i + 1)), F.lit("")).alias(n)
          for i, n in enumerate(names)])
    typed = conform(as_text, table, keep=["_bad_count"])
    reason = F.when(F.col("_bad_count"), F.lit("field_count")).otherwise(F.col("reason"))
    return typed.select(*names, reason.isNull().alias("accepted"), reason.alias("reason"))
