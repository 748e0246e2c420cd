"""Column-level cleansing rules.

Every function takes and returns ``Column`` expressions made of Spark
built-ins, so the rules run inside whole-stage code generation and are pushed
through the optimizer like any other projection.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.schemas import UNKNOWN, WHOLE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs, CR and other blanks stay."""
    return F.trim(_col(c), F.lit(" "))


def match_key(c: Column | str) -> Column:
    """Key used to compare text keys: letter case and trailing spaces ignored.

    NULL stays NULL, so a NULL key never matches anything in an equi-join.
    """
    return F.upper(F.rtrim(_col(c)))


def code(c: Column | str) -> Column:
    """Normalized code for lookups: outer spaces removed, upper case."""
    return F.upper(trim_spaces(c))


def decode_codes(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map a code to its label; NULL, blank and unlisted codes give ``default``."""
    normalized = code(c)
    expr = None
    for key, label in mapping.items():
        expr = (F.when(normalized == F.lit(key), F.lit(label)) if expr is None
                else expr.when(normalized == F.lit(key), F.lit(label)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def normalize_synonyms(c: Column | str, groups: Mapping[str, Iterable[str]],
                       default: str = UNKNOWN) -> Column:
    """Map any listed spelling to its standard label (an allow-list)."""
    normalized = code(c)
    expr = None
    for label, spellings in groups.items():
        cond = normalized.isin(*list(spellings))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def category_id_of(prd_key: Column | str) -> Column:
    """Characters 1-5 of a composite product key, dashes turned to underscores."""
    return F.replace(F.substring(_col(prd_key), 1, 5), F.lit("-"), F.lit("_"))


def product_key_of(prd_key: Column | str) -> Column:
    """The composite key from character 7 on; empty text when shorter."""
    return F.substring(_col(prd_key), 7, 2147483647)


def strip_key_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` in any letter case; other values pass."""
    k = _col(c)
    return F.when(F.upper(F.substring(k, 1, len(prefix))) == F.lit(prefix.upper()),
                  F.substring(k, len(prefix) + 1, 2147483647)).otherwise(k)


def strip_key_separator(c: Column | str, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def null_future_dates(c: Column | str, as_of: Column) -> Column:
    """A date later than ``as_of`` becomes NULL; there is no lower bound."""
    d = _col(c)
    return F.when(d <= as_of, d)


def prefer_master(master: Column | str, fallback: Column | str,
                  unknown: str = UNKNOWN) -> Column:
    """The master value unless it is unknown, else the fallback, else unknown."""
    m = _col(master)
    return F.when(m != F.lit(unknown), m).otherwise(F.coalesce(_col(fallback), F.lit(unknown)))


def to_whole(c: Column) -> Column:
    """Cast to a whole-unit decimal; a value too large for it becomes NULL."""
    return c.try_cast(WHOLE)


def amount_needs_repair(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """True when the raw amount is missing, not positive or not quantity x |price|.

    A comparison with a NULL operand is unknown and does not count as true.
    """
    s, q, p = _col(sales), _col(qty), _col(price)
    return F.coalesce(s.isNull() | (s <= 0) | (s != q * F.abs(p)), F.lit(False))


def price_needs_repair(price: Column | str) -> Column:
    """True when the raw unit price is missing or not positive."""
    p = _col(price)
    return p.isNull() | (p <= 0)


def repair_amount(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Rebuilt amount from raw values (see ``amount_needs_repair``)."""
    s, q, p = _col(sales), _col(qty), _col(price)
    return F.when(amount_needs_repair(s, q, p), to_whole(q * F.abs(p))).otherwise(s)


def repair_price(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Derived unit price from the raw amount when the raw price is unusable.

    Raw amount / quantity, rounded half away from zero to whole units; NULL when
    the quantity is zero or anything is NULL.
    """
    s, q, p = _col(sales), _col(qty), _col(price)
    derived = to_whole(F.round(F.try_divide(s, F.nullif(q, F.lit(0))), 0))
    return F.when(price_needs_repair(p), derived).otherwise(p)


def measures_inconsistent(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """True when a measure is NULL or not positive, or amount != quantity x price."""
    s, q, p = _col(sales), _col(qty), _col(price)
    ok = (s > 0) & (q > 0) & (p > 0) & (s == q * p)
    return ~F.coalesce(ok, F.lit(False))


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "month")


def whole_years_between(birth: Column | str, as_of: Column) -> Column:
    """Completed years between two dates (age on ``as_of``)."""
    b = _col(birth)
    years = F.year(as_of) - F.year(b)
    before_birthday = (F.month(as_of) < F.month(b)) | (
        (F.month(as_of) == F.month(b)) & (F.dayofmonth(as_of) < F.dayofmonth(b)))
    return years - F.when(before_birthday, 1).otherwise(0)
