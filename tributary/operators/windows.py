"""Per-key window operators: newest row per key and validity ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   drop_null_keys: bool = False) -> DataFrame:
    """Keep the first row per key by ``order`` (the whole row wins).

    ``order`` lists sort expressions, most significant first, e.g.
    ``[F.col("d").desc_nulls_last()]``.  Remaining columns are appended as
    tie-breakers so the survivor is deterministic.  The ``row_number() == 1``
    filter is planned as a window group limit on both sides of the shuffle, so
    a key holding many rows is cut down before it is exchanged.
    """
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    named = {k for k in keys}
    ties = [F.col(c).asc_nulls_last() for c in df.columns if c not in named]
    w = Window.partitionBy(*keys).orderBy(*order, *ties)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def close_validity(df: DataFrame, keys: Sequence[str], start: str, end: str,
                   tie_breakers: Sequence[str]) -> DataFrame:
    """Rebuild ``end`` as the day before the next version's start within a key.

    Versions are ordered by ``start`` (NULL first) and then ``tie_breakers``
    ascending; the last version of each key gets a NULL end.  NULL keys form
    one key.

    The next start is looked up among the distinct start days of a key, which
    the calendar bounds however many versions the key has.  It ends the last
    version of a day; the others of that day end the day before it, since the
    next version starts on the same day.
    """
    days = df.select(*keys, start).distinct().withColumn(
        "_next", F.lead(start).over(Window.partitionBy(*keys).orderBy(F.col(start).asc_nulls_first())))
    days = days.select(*[F.col(k).alias(f"_{i}") for i, k in enumerate([*keys, start])], "_next")
    on = [F.col(k).eqNullSafe(F.col(f"_{i}")) for i, k in enumerate([*keys, start])]
    last = F.row_number().over(Window.partitionBy(*keys, start).orderBy(
        *[F.col(t).desc_nulls_first() for t in tie_breakers])) == 1
    columns = df.columns if end in df.columns else [*df.columns, end]
    closed = F.date_sub(F.when(F.col("_last"), F.col("_next")).otherwise(F.col(start)), 1)
    return df.withColumn("_last", last).join(days, on, "left").select(
        *[closed.alias(end) if c == end else F.col(c) for c in columns])
