"""Join operators that stay fast when one key holds a large share of the rows.

Two regimes, chosen from checked sizes:

* The right side (a dimension) has at most ``MAX_BROADCAST_ROWS`` rows: it
  is broadcast, the fact is never shuffled and key skew does not matter.
* Otherwise hot keys of the left side are found with one ``freqItems`` pass
  over the key column and the join is salted: left rows with a hot key get a
  salt computed from a hash of the row (deterministic, so retried tasks agree)
  and the few right rows of the hot keys are replicated once per salt value.
  A hot key is then spread over ``salts`` tasks while the fact is scanned
  once and shuffled once.  AQE skew-join splitting remains on as a backstop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_SUPPORT = 0.01
"""A key seen in at least this share of the rows is handled as a hot key."""

MAX_BROADCAST_ROWS = 500_000
"""Largest right side broadcast whole; its row count is checked first."""

SALTS = 64
"""Number of tasks a hot key is spread over in a salted join."""

SMALL_LOOKUP_ROWS = 100_000
"""Largest lookup table that is broadcast; its row count is checked first."""


def hot_keys(df: DataFrame, columns: Sequence[str],
             support: float = HOT_KEY_SUPPORT) -> dict[str, list]:
    """Candidate hot values per column: share of the rows at least ``support``.

    One distributed pass over the named columns (``freqItems``).  Each answer
    holds at most about 1/support values, so it is safe to bring to the
    driver; false positives only change the plan, never the result.
    """
    row = df.select(*columns).stat.freqItems(list(columns), support).collect()[0]
    return {c: [v for v in row[i] if v is not None] for i, c in enumerate(columns)}


def left_join_skew_safe(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                        condition: Column | None = None, hot: list | None = None,
                        right_rows: int | None = None,
                        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                        support: float = HOT_KEY_SUPPORT, salts: int = SALTS) -> DataFrame:
    """Left outer join on ``left.left_key = right.right_key`` (plus ``condition``).

    Every left row appears once per match, or once with NULLs when nothing
    matches; NULL keys never match.  ``left_key`` and ``right_key`` must be
    distinct column names.  ``hot`` may pass hot keys found earlier (for
    example on the un-joined fact), saving the detection pass; ``right_rows``
    may pass the right side's row count when it is already known.
    """
    on = F.col(left_key) == F.col(right_key)
    if condition is not None:
        on = on & condition
    if right_rows is None:
        right_rows = right.count()
    if right_rows <= max_broadcast_rows:
        return left.join(F.broadcast(right), on, "left")
    keys = hot if hot is not None else hot_keys(left, [left_key], support)[left_key]
    return salted_left_join(left, right, left_key, right_key, keys, condition, salts)


def salted_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     keys: list, condition: Column | None = None,
                     salts: int = SALTS) -> DataFrame:
    """Left join where rows of the given hot keys are spread over ``salts`` tasks.

    Rows with a NULL key match nothing and are spread in the same way.
    """
    hot_left = F.coalesce(F.col(left_key).isin(keys), F.lit(True)) | F.col(left_key).isNull()
    hot_right = F.coalesce(F.col(right_key).isin(keys), F.lit(False))
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = left.withColumn(
        "_salt", F.when(hot_left, F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)))
    salted_right = _replicate_hot(right, hot_right, salts)
    on = (F.col(left_key) == F.col(right_key)) & (F.col("_salt") == F.col("_rsalt"))
    if condition is not None:
        on = on & condition
    return salted_left.join(salted_right, on, "left").drop("_salt", "_rsalt")


def _replicate_hot(right: DataFrame, hot_right: Column, salts: int) -> DataFrame:
    """Cold right rows with salt 0, and one copy of every hot-key row per salt."""
    cold = right.select("*", F.lit(0).alias("_rsalt"))
    copies = right.where(hot_right).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_rsalt"))
    return cold.where(~hot_right).unionByName(copies)


def left_join_lookup(df: DataFrame, lookup: DataFrame, on: Column,
                     max_rows: int = SMALL_LOOKUP_ROWS) -> DataFrame:
    """Left join to a lookup table, broadcasting it only when its size is checked."""
    if lookup.count() <= max_rows:
        lookup = F.broadcast(lookup)
    return df.join(lookup, on, "left")
