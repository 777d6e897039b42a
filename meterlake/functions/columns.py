"""Scalar and aggregate column helpers.

Money and distance columns are doubles holding values with cents.  Summing
doubles in parallel gives an order-dependent result, so report totals are
summed as whole hundredths of a cent in 64-bit integers (exact for values with at most
``scale`` decimals) and only the final total is turned back into the
nearest double.
Pandas-style reports skip NaN and give 0.0 for a group with nothing to sum;
``exact_sum`` does both.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from meterlake.schemas import NA_TOKENS

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def money_units(c: ColumnOrName, scale: int = 4) -> Column:
    """A money value as a whole number of 10^-scale units; NaN and NULL give NULL.

    Exact for values with at most ``scale`` decimals, which a double holds
    within a tiny fraction of a unit; ``rint`` is plain arithmetic, unlike a
    decimal cast, which goes through the value's text form.
    """
    return F.rint(nan_to_null(c) * (10**scale)).cast("long")


def units_total(total: ColumnOrName, scale: int = 4) -> Column:
    """A sum of units back in currency as the nearest double; NULL (nothing summed) is 0.0.

    The division is done in decimal, so the result is the correctly rounded
    double of the exact total even beyond 2^53 units.
    """
    units = F.coalesce(_col(total), F.lit(0)).cast(DecimalType(38, 0))
    return (units / F.lit(10**scale).cast(DecimalType(scale + 1, 0))).cast("double")


def exact_sum(c: ColumnOrName, scale: int = 4) -> Column:
    """Sum skipping NULL and NaN, exact in units of 10^-scale, as the nearest double.

    Each value is taken in whole units; the sum of an
    empty or all-missing group is 0.0.  Sums are order-independent, so the
    result does not depend on partitioning.  A group whose total exceeds
    9.2e14 currency units raises an overflow error (ANSI mode).
    """
    return units_total(F.sum(money_units(c, scale)), scale)


def month_key(ts: ColumnOrName) -> Column:
    """Calendar month of a timestamp as 'YYYY-MM' (session time zone, UTC)."""
    return F.date_format(_col(ts), "yyyy-MM")


def folder_of(path: ColumnOrName) -> Column:
    """The path segment directly above the file name ('' if there is none).

    Same result as extracting ``([^/]+)/[^/]+$``, in linear time: the
    regular expression retries from every position of the path.
    """
    path = _col(path)
    folder = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    has_both = (F.instr(path, "/") > 0) & (F.substring_index(path, "/", -1) != "")
    return F.when(path.isNull(), F.lit(None)).when(has_both, folder).otherwise(F.lit(""))


def parse_location_id(text: ColumnOrName) -> Column:
    """Zone id text to int: ASCII digits, optionally space-padded, else NULL."""
    text = _col(text)
    return F.when(text.rlike(r"^ *[0-9]+ *$"), F.trim(text).try_cast("int"))


def na_to_null(c: ColumnOrName, tokens: Iterable[str] = NA_TOKENS) -> Column:
    """Text exactly equal to a placeholder word becomes NULL."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def clean_name(c: ColumnOrName) -> Column:
    """Trim space characters (tabs stay) and title-case each space-separated word."""
    return F.initcap(F.trim(_col(c)))


def row_fingerprint(columns: Iterable[ColumnOrName], sep: str = "||") -> Column:
    """Lower-case hex SHA-256 of the columns' text forms joined by ``sep``.

    NULLs are skipped, so NULLs in different places can collide: this is a
    change detector, not a key.  Doubles print as the shortest decimal that
    reads back exactly (scientific from 1e7 and below 1e-3), timestamps as
    'yyyy-MM-dd HH:mm:ss[.fraction]' in the session time zone.
    """
    parts = [_col(c).cast("string") for c in columns]
    return F.sha2(F.concat_ws(sep, *parts), 256)


def format_amount(c: ColumnOrName) -> Column:
    """Money as display text: half-up to two decimals, thousands separators."""
    return F.format_number(F.round(_col(c), 2), 2)
