"""Cleaning expressions for listing attributes and published numbers.

All of them are native column expressions (regular expressions, casts,
``when`` chains), so they run inside whole-stage code generation with no
Python in the data path.  Casts use ``try_cast`` so that bad text becomes
null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around numbers: ASCII white space plus the
# non-breaking spaces that copy-pasted prices carry.
_WS = r"[\s\x{00A0}\x{2007}\x{202F}]"
_OUTER_WS = rf"^{_WS}+|{_WS}+$"

# A plain decimal number with '.' as the decimal point.
_DECIMAL_SHAPE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Canonical transmission labels: (lower-case prefix, label), first match wins.
TRANSMISSION_RULES = (
    ("automátic", "Automática"),
    ("manual", "Manual"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, non-breaking spaces included."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def read_decimal_text(text: Column, dtype: str) -> Column:
    """Cast a plain decimal text to ``dtype``; anything else gives null."""
    return F.when(text.rlike(_DECIMAL_SHAPE), text.try_cast(dtype))


def clean_money(c: Column | str, dtype: str = "decimal(18,2)") -> Column:
    """Money text in Brazilian format ('R$ 84.123,45') to a decimal; bad or missing gives 0.

    Every 'r$' is removed ignoring case, every '.' is a thousands separator,
    ',' is the decimal point, and the amount is rounded half up to cents.
    """
    text = F.regexp_replace(_col(c), r"(?i)r\$", "")
    text = F.translate(text, ".", "")
    text = F.translate(text, ",", ".")
    text = strip_outer_space(text)
    return F.coalesce(read_decimal_text(text, dtype), F.lit(0).cast(dtype))


def clean_kilometers(c: Column | str) -> Column:
    """Mileage text ('12000 km') to a double; '.' is a decimal point; bad text gives null."""
    text = strip_outer_space(F.regexp_replace(_col(c), "km", ""))
    return read_decimal_text(text, "double")


def canonical_transmission(c: Column | str) -> Column:
    """Map a transmission text to its canonical label by lower-case prefix.

    Case is ignored (accented letters too) but accents are not: 'Automatica'
    stays as it is.  Unmatched text is returned unchanged; null stays null.
    """
    raw = _col(c)
    lowered = F.lower(raw)
    out = None
    for prefix, label in TRANSMISSION_RULES:
        cond = lowered.startswith(prefix)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(raw)


def parse_br_decimal(c: Column | str, dtype: str = "decimal(28,9)") -> Column:
    """Published number text in Brazilian format to a decimal.

    Outer white space is stripped; empty or null gives null; '.' separates
    thousands and ',' is the decimal point ('1.234,5' is 1234.5).  Text that
    is still not a number gives null.
    """
    text = strip_outer_space(_col(c))
    text = F.translate(F.translate(text, ".", ""), ",", ".")
    return F.when(text != "", read_decimal_text(text, dtype))


def zero_as_null(c: Column | str) -> Column:
    """A zero sentinel ('unknown') becomes null."""
    return F.nullif(_col(c), F.lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """``100 * a / b`` as a double; null when ``b`` is null or 0."""
    return F.lit(100.0) * F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0)))
