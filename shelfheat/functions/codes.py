"""Column expressions that read scan codes, catalog codes and facing counts.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfheat.constants import SHELF_MARKERS

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing ASCII spaces only (tabs and other blanks stay)."""
    return F.trim(_col(c))


def digits_to_long(text: ColumnOrName) -> Column:
    """BIGINT of a string of one or more ASCII digits; NULL if not digits or too large."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))


def normalize_primary_code(code: ColumnOrName) -> Column:
    """Catalog primary code text -> the integer that scans compare with.

    Spaces around the code are ignored and leading zeros drop out, so
    ``'000000021598'`` and ``' 21598 '`` both give 21598. Anything that is not
    purely digits (``''``, ``'12X345'``, ``'4100.5'``) or overflows BIGINT is NULL.
    """
    return digits_to_long(trim_spaces(code))


def normalize_alt_code(code: ColumnOrName) -> Column:
    """Alternate code text -> the integer value of its first run of ASCII digits.

    ``'A50045808028-8'`` gives 50045808028 and ``'CS 5004/9'`` gives 5004; text
    without digits, NULL text, or a run too large for BIGINT gives NULL.
    """
    run = F.regexp_extract(_col(code), "([0-9]+)", 1)
    return F.when(run != "", run.try_cast("bigint"))


def parse_scan_code(field: ColumnOrName) -> Column:
    """Scan line code field -> BIGINT (leading zeros dropped) or NULL if unusable."""
    return digits_to_long(trim_spaces(field))


def parse_facings(field: ColumnOrName) -> Column:
    """Scan line facings field -> INT (optional leading minus) or NULL if unusable/missing."""
    t = trim_spaces(field)
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("int"))


def is_marker(code: ColumnOrName, markers: Iterable[int] = SHELF_MARKERS) -> Column:
    """True for a shelf-marker code; a NULL code is not a marker."""
    return F.coalesce(_col(code).isin(list(markers)), F.lit(False))


def code_text(code: ColumnOrName) -> Column:
    """Decimal text of an integer code, without leading zeros."""
    return _col(code).cast("string")
