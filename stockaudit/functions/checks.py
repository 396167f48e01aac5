"""Column expressions used by the batch audit.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and keep SQL three-valued logic: a NULL input gives NULL unless the result is
already decided (``TRUE OR NULL`` is TRUE).
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockaudit.schema import QTYS, SLOT_PARTS

# A numeric batch number: one or more ASCII digits and nothing else.
# \A and \z anchor the whole value; Java's $ would also match before a
# final newline.
DIGITS_ONLY = r"\A[0-9]+\z"

BLOCKED_FLAG = "X"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip the space character U+0020 at both ends; tabs and no-break
    spaces stay, case is unchanged."""
    return F.btrim(_col(c), F.lit(" "))


def left_chars(c: str | Column, n: int | Column) -> Column:
    return F.left(_col(c), n if isinstance(n, Column) else F.lit(n))


def right_chars(c: str | Column, n: int | Column) -> Column:
    """Last n characters; the whole value when it is shorter, '' for n = 0."""
    return F.right(_col(c), n if isinstance(n, Column) else F.lit(n))


def concat_key(*cols: str | Column) -> Column:
    """Plain concatenation; NULL when any part is NULL."""
    return F.concat(*[_col(c) for c in cols])


def is_numeric(batch: str | Column = "batch", pattern: str = DIGITS_ONLY) -> Column:
    return _col(batch).rlike(pattern)


def contains_space(batch: str | Column = "batch") -> Column:
    return _col(batch).contains(" ")


def suffix_mismatch(
    batch: str | Column = "batch", category: str | Column = "stock_category"
) -> Column:
    """The batch's last two characters differ from the category's first
    character followed by its last one."""
    cat = _col(category)
    return right_chars(batch, 2) != F.concat(left_chars(cat, 1), right_chars(cat, 1))


def not_ends_with(value: str | Column, suffix: str | Column) -> Column:
    """``value`` does not end with ``suffix``; an empty suffix always matches
    and a suffix longer than the value is compared with the whole value."""
    sfx = _col(suffix)
    return right_chars(value, F.length(sfx)) != sfx


def is_blocked(flag: str | Column = "deletion_flag") -> Column:
    return _col(flag) == F.lit(BLOCKED_FLAG)


def is_unblocked(flag: str | Column = "deletion_flag") -> Column:
    """Non-NULL and not 'X'; a NULL flag is neither blocked nor unblocked."""
    return _col(flag) != F.lit(BLOCKED_FLAG)


def has_no_stock(cols: list[str] = QTYS) -> Column:
    """Every bucket equals 0 (a NULL bucket leaves the answer unknown)."""
    return reduce(and_, [F.col(c) == 0 for c in cols])


def has_stock(cols: list[str] = QTYS) -> Column:
    """Some bucket differs from 0; negative stock counts as stock."""
    return reduce(or_, [F.col(c) != 0 for c in cols])


def slot_key(parts: list[str] = SLOT_PARTS) -> Column:
    """Material, grid value and stock category concatenated without a
    separator. Different triples can produce the same key."""
    return concat_key(*parts)


def is_true(c: Column) -> Column:
    """Collapse three-valued logic: only TRUE counts."""
    return F.coalesce(c, F.lit(False))


def all_not_null(cols: list[str]) -> Column:
    return reduce(and_, [F.col(c).isNotNull() for c in cols])


def valuation_mismatch(
    grid: str | Column = "grid_value", valuation: str | Column = "valuation_type"
) -> Column:
    return not_ends_with(grid, valuation)


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal for a naive ``datetime``, independent of the
    session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
