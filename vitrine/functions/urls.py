"""Request URLs of the listing search API, built as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def form_encode(c: Column) -> Column:
    """Encode text as in HTML form submission.

    UTF-8 bytes; letters, digits and '-', '_', '.', '~' are kept; a space is
    '+'; every other byte is '%' and two upper-case hex digits.  Spark's
    ``url_encode`` follows the same rule except that it keeps '*' and encodes
    '~', which the two replacements correct.
    """
    encoded = F.url_encode(c)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def query_string(params: list[tuple[str, Column]]) -> Column:
    """``name=value`` pairs joined by '&'; a null value leaves its pair out."""
    pairs = [F.concat(F.lit(f"{name}="), form_encode(value.cast("string"))) for name, value in params]
    return F.concat_ws("&", *pairs)


def search_url(base_url: str, params: list[tuple[str, Column]]) -> Column:
    return F.concat(F.lit(base_url), F.lit("?"), query_string(params))


def detail_url(base_url: str, listing_id: Column) -> Column:
    return F.concat(F.lit(base_url.rstrip("/") + "/"), listing_id)
