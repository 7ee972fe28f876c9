"""Display text for reports: day/month/year dates, Spanish month names and numbers with a
fixed number of decimals, rounded from the exact binary value with ties away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bloomcast import config as C

_SPLIT = 134217729.0  # 2**27 + 1, Veltkamp's splitting constant for doubles


def _split(a: Column) -> tuple[Column, Column]:
    c = a * F.lit(_SPLIT)
    hi = c - (c - a)
    return hi, a - hi


def _exact_product(a: Column, b: float) -> tuple[Column, Column]:
    """Dekker's two-product: a * b == p + e exactly, with p the rounded double product."""
    p = a * F.lit(b)
    ahi, alo = _split(a)
    bhi, blo = _split(F.lit(b))
    e = ((ahi * bhi - p) + ahi * blo + alo * bhi) + alo * blo
    return p, e


def fixed_decimals(v: Column, decimals: int) -> Column:
    """``v`` with exactly ``decimals`` decimals; exact ties round away from zero; a
    negative value keeps its minus sign; NULL gives ''."""
    scale = 10.0 ** decimals
    a = F.abs(v)
    p, e = _exact_product(a, scale)
    q = F.floor(p)
    frac = (p - q) + e
    n = F.when(frac >= F.lit(0.5), q + 1).otherwise(q).cast("decimal(38,0)")
    digits = n.cast("string")
    if decimals == 0:
        body = digits
    else:
        # lpad would cut longer strings, so pad only short ones.
        padded = F.when(F.length(digits) > decimals, digits).otherwise(F.lpad(digits, decimals + 1, "0"))
        body = F.concat(padded.substr(F.lit(1), F.length(padded) - decimals), F.lit("."),
                        padded.substr(F.length(padded) - decimals + 1, F.lit(decimals)))
    signed = F.when(v < 0, F.concat(F.lit("-"), body)).otherwise(body)
    return F.when(v.isNull(), F.lit("")).otherwise(signed)


def whole_or_two_decimals(v: Column) -> Column:
    """Whole numbers without decimals or point, anything else with two decimals."""
    whole = v == F.floor(v)
    return F.when(v.isNull(), F.lit("")).when(whole, fixed_decimals(v, 0)).otherwise(fixed_decimals(v, 2))


def day_month_year(d: Column) -> Column:
    """dd/MM/yyyy, or '-' when the date is missing."""
    return F.coalesce(F.date_format(d, "dd/MM/yyyy"), F.lit("-"))


def spanish_month(month: Column) -> Column:
    """Lower-case Spanish month name of a month number."""
    return F.element_at(F.array(*[F.lit(m) for m in C.SPANISH_MONTHS]), month)


def month_year_text(d: Column) -> Column:
    """Capitalised Spanish month name and year, as 'Marzo 2026'."""
    return F.concat(F.initcap(spanish_month(F.month(d))), F.lit(" "), F.year(d).cast("string"))
