"""Small column expressions for labels and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month_label(d: Column) -> Column:
    """'2020-1' style label: year, '-', month without zero padding."""
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.month(d).cast("string"))


def normalised_code(code: Column) -> Column:
    """Trimmed, upper-cased code; empty text becomes null."""
    c = F.upper(F.trim(code))
    return F.when(c != "", c)


def normalised_label(label: Column) -> Column:
    return F.lower(F.trim(label))
