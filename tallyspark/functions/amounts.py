"""Amount column functions: parsing free text to cents, rounding, bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column) -> Column:
    """Round halves toward positive infinity (spreadsheet-style rounding)."""
    return F.floor(col + F.lit(0.5)).cast("bigint")


def clean_amounts(col: Column) -> Column:
    """Free-text statement amount to signed cents (bigint), null when unusable.

    White space is removed; a leading '-' or U+2212 or enclosing parentheses
    mean negative; only digits, '.', ',' and apostrophes may remain.  The last
    '.' or ',' is the decimal point when 1, 2 or 4 to 9 digits follow it;
    every other separator groups thousands.
    """
    s = F.regexp_replace(col, r"(?U)\s+", "")
    neg = s.rlike("^[-−]") | s.rlike(r"^\(.*\)$")
    body = F.regexp_replace(F.regexp_replace(s, "^[-−]", ""), r"^\((.*)\)$", "$1")
    valid = body.rlike(r"^[0-9.,']*$") & body.rlike("[0-9]")
    dec_re = r"^(.*)[.,]([0-9]{1,2}|[0-9]{4,9})$"
    has_dec = body.rlike(dec_re)
    int_part = F.when(has_dec, F.regexp_extract(body, dec_re, 1)).otherwise(body)
    frac = F.when(has_dec, F.regexp_extract(body, dec_re, 2)).otherwise(F.lit(""))
    int_digits = F.regexp_replace(int_part, "[^0-9]", "")
    num_text = F.concat(
        F.when(int_digits == "", F.lit("0")).otherwise(int_digits),
        F.lit("."),
        F.when(frac == "", F.lit("0")).otherwise(frac),
    )
    value = num_text.try_cast("decimal(38,9)")
    signed = F.when(neg, -value).otherwise(value)
    cents = F.floor(signed * F.lit(100) + F.lit(0.5))
    return F.when(valid, cents.try_cast("bigint"))


AMOUNT_BIN_EDGES = [(20, "low"), (50, "medium_low"), (150, "medium"), (500, "medium_high")]


def amount_bin(dollars: Column) -> Column:
    """Bin of the absolute dollar amount: low, medium_low, medium, medium_high, high.

    A null amount counts as 0 dollars.
    """
    a = F.abs(F.coalesce(dollars.cast("double"), F.lit(0.0)))
    out = None
    for edge, name in AMOUNT_BIN_EDGES:
        out = F.when(a < edge, F.lit(name)) if out is None else out.when(a < edge, F.lit(name))
    return out.otherwise(F.lit("high"))
