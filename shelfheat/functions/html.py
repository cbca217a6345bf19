"""HTML text helpers for the shelf reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def escape_html(text: Column) -> Column:
    """Escape & < > and double quotes; a NULL label becomes empty text."""
    t = F.coalesce(text, F.lit(""))
    t = F.replace(t, F.lit("&"), F.lit("&amp;"))
    t = F.replace(t, F.lit("<"), F.lit("&lt;"))
    t = F.replace(t, F.lit(">"), F.lit("&gt;"))
    return F.replace(t, F.lit('"'), F.lit("&quot;"))


def units_text(units: Column) -> Column:
    """Units as plain decimal text with exactly three decimals, e.g. ``-2.500``."""
    return units.cast("decimal(38,3)").cast("string")
