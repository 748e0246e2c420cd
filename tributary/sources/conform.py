"""Fit rows to a declared table schema: types, column order and text widths.

``conform`` converts every column to its declared type with ``try_cast``
(a value that does not convert is a reject, not a failure of the job) and
checks text widths, the way a typed table refuses values on insert.  It
returns all rows with ``accepted`` and ``reason`` so callers can split the
accepted rows from rejects in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.schemas import RAW_SCHEMAS, text_width

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT_DATE = r"^[0-9]{8}$"
_WHOLE_TEXT = r"^-?[0-9]+$"


def convert(value: Column, source: T.DataType, target: T.DataType) -> Column:
    """``value`` converted to ``target``; NULL when it does not convert."""
    if source == target:
        return value
    if isinstance(source, T.StringType) and isinstance(target, T.DateType):
        return (F.when(value.rlike(_DATE_TEXT), value.try_cast(target))
                 .when(value.rlike(_COMPACT_DATE), F.try_to_date(value, "yyyyMMdd")))
    if isinstance(source, T.StringType) and isinstance(target, (T.DecimalType, T.LongType,
                                                                 T.IntegerType)):
        return F.when(value.rlike(_WHOLE_TEXT), value.try_cast(target))
    return value.try_cast(target)


def conform(df: DataFrame, table: str, keep: list[str] | None = None) -> DataFrame:
    """Rows typed to ``table``'s schema, with ``accepted`` and ``reason``.

    Empty text becomes NULL before conversion.  The reason names the first
    offending column in schema order: ``bad_value:<col>`` when a non-empty
    value does not convert, ``too_long:<col>`` when text is wider than the
    declared width (trailing spaces not counted).  NULLs always fit.  Columns
    named in ``keep`` are carried through unchanged.
    """
    keep = keep or []
    schema = RAW_SCHEMAS[table]
    given, typed, checks = [], [], []
    for field in schema.fields:
        name, src_type = field.name, df.schema[field.name].dataType
        raw, value = F.col(name), F.col(name)
        if isinstance(src_type, T.StringType) and not isinstance(field.dataType, T.StringType):
            raw = F.nullif(raw, F.lit(""))
        typed.append(convert(raw, src_type, field.dataType).alias(name))
        if not (src_type == field.dataType):
            given.append(raw.isNotNull().alias(f"_given_{name}"))
            checks.append((F.col(f"_given_{name}") & value.isNull(), f"bad_value:{name}"))
        if isinstance(field.dataType, T.StringType):
            width = text_width(table, name)
            checks.append((F.coalesce(F.length(F.rtrim(value)) > width, F.lit(False)),
                           f"too_long:{name}"))
    reason = None
    for cond, label in checks:
        reason = (F.when(cond, F.lit(label)) if reason is None
                  else reason.when(cond, F.lit(label)))
    reason = F.lit(None).cast("string") if reason is None else reason
    # The checks read the converted columns, so a value is converted once for both.
    return df.select(*typed, *given, *keep).select(
        *[f.name for f in schema.fields], *keep, reason.alias("reason")).select(
        *[f.name for f in schema.fields], *keep, F.col("reason").isNull().alias("accepted"),
        "reason")
