"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

A found value is read as digits of mixed bases (ten for a digit, 256 for a
part of an IP address, 26 for a letter) and permuted by a keyed Feistel
network: in turn, each half is shifted by a keyed hash of the other.  The
result has the same format and is a one-to-one image of the value, so equal
values stay linked across documents and different ones stay apart, while
nothing leads back without the key.

Everything here is DataFrame operations; no text leaves the JVM.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
DATE_CYCLE = (189, 773)  # 146,097 days: the calendar repeats every 400 years
DATE_START = "1800-01-01"

# What each kind of value looks like; numbers must not touch further digits or letters.
MAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ADDRESS = r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\w|\.\d)"
DATE = r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])"
# Calling codes of countries; phone numbers have 8 to 15 digits with them.
COUNTRY = (r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
           r"|(?:2[1-689]|3[578]|42|5[09]|6[7-9]|8[0578]|9[679])\d)")
# Area codes in brackets: three digits before seven, two before eight or nine, or a leading zero.
AREA = r"\((?:\d{3}\)[ .-]?\d{3}[ .-]?\d{4}|\d{2}\)[ .-]?\d{4,5}[ .-]?\d{4}|0\d{2,3}\)[ .-]?\d{3,4}[ .-]?\d{3,4})(?!\w)"
PHONE = (rf"(?<![\w+])(?:\+{COUNTRY}[ .-]?)?{AREA}"
         rf"|(?<![\w+])(?=\+(?:\d[ .-]?){{7,14}}\d(?!\w))\+{COUNTRY}(?:[ .-]?\d{{2,4}}){{2,4}}(?!\w)")
CARD_START, CARD_END = r"(?<![\w.+-])", r"(?![\w-])"
CARDS = (r"\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}", r"\d{4}(?:[ -]?\d{4}){3}[ -]\d{1,3}")


def digits(values: Column, base: int) -> Column:
    """An array of numbers as digits of one base."""
    return F.transform(values, lambda d: F.struct(d.cast("int").alias("digit"), F.lit(base).alias("base")))


def permute(number: Column, key: str) -> Column:
    """Permute an array of ``struct<digit int, base int>`` one-to-one within its bases.

    The first digits of each half are its own; the halves swap places after
    every round, and an even number of rounds puts them back.
    """
    def turn(state: Column, round_: Column) -> Column:
        seed = F.concat_ws("|", F.lit(key), round_.cast("string"),
                           F.array_join(F.transform(state["right"], lambda d: d["digit"].cast("string")), ","))
        shift = lambda i, base: F.pmod(F.conv(F.substring(F.sha2(F.concat_ws("|", seed, i.cast("string")), 256), 1, 12),
                                              16, 10).cast("long"), base).cast("int")
        moved = F.transform(state["left"], lambda d, i: F.struct(
            F.pmod(d["digit"] + shift(i, d["base"]), d["base"]).alias("digit"), d["base"].alias("base")))
        return F.struct(state["right"].alias("left"), moved.alias("right"))

    half = F.ceil(F.size(number) / 2).cast("int")
    halves = F.struct(F.slice(number, F.lit(1), half).alias("left"),
                      F.slice(number, half + 1, F.size(number)).alias("right"))
    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn)
    return F.transform(F.concat(done["left"], done["right"]), lambda d: d["digit"])


def luhn_sum(number: Column) -> Column:
    """The card checksum of an array of digits whose last one counts once."""
    doubled = F.transform(number, lambda d, i: F.when((F.size(number) - i) % 2 == 0, F.when(d > 4, 2 * d - 9)
                                                      .otherwise(2 * d)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d)


def _characters(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(f"({pattern})"), F.lit(1))


def _put_back(value: Column, pattern: Column | str, new: Column) -> Column:
    """``value`` with its matches of ``pattern`` replaced, in order, by the strings of ``new``."""
    return F.array_join(F.flatten(F.zip_with(F.split(value, pattern, -1), new, lambda gap, x: F.array(
        gap, F.coalesce(x, F.lit(""))))), "")


def _digits_of(value: Column) -> Column:
    return F.transform(_characters(value, r"\d"), lambda d: d.cast("int"))


def card_numbers(text: Column) -> Column:
    """The numbers in a text that look like cards and have a valid checksum.

    Every place where one can start is tried, so a number beside a card does
    not hide it.
    """
    alike = F.concat(*[F.regexp_extract_all(text, F.lit(f"{CARD_START}(?=({card}){CARD_END})"), F.lit(1)) for card in CARDS])
    return F.filter(F.array_distinct(alike), lambda value: luhn_sum(_digits_of(value)) % 10 == 0)


def card_pseudonym(value: Column, key: str) -> Column:
    """Every digit but the last permuted; the last one makes the checksum valid again."""
    own = _digits_of(value)
    moved = permute(digits(F.slice(own, F.lit(1), F.greatest(F.size(own) - 1, F.lit(1))), 10), key)
    check = F.pmod(-luhn_sum(F.concat(moved, F.array(F.lit(0)))), F.lit(10)).cast("int")
    return _put_back(value, r"\d", F.transform(F.concat(moved, F.array(check)), lambda d: d.cast("string")))


def phone_pseudonym(value: Column, key: str) -> Column:
    """Every digit permuted."""
    moved = permute(digits(_digits_of(value), 10), key)
    return _put_back(value, r"\d", F.transform(moved, lambda d: d.cast("string")))


def address_pseudonym(value: Column, key: str) -> Column:
    """Another IP address; a value with a part above 255 is none and stays."""
    parts = F.transform(F.split(value, r"\."), lambda d: d.cast("int"))
    moved = F.array_join(F.transform(permute(digits(parts, 256), key), lambda d: d.cast("string")), ".")
    return F.when(F.array_max(parts) <= 255, moved).otherwise(value)


def date_pseudonym(value: Column, key: str) -> Column:
    """Another date between 1800 and 2199; impossible dates and dates outside those years stay."""
    day = F.datediff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), F.lit(DATE_START).cast("date"))
    high, low = DATE_CYCLE
    number = F.array(F.struct(F.floor(day / low).cast("int").alias("digit"), F.lit(high).alias("base")),
                     F.struct((day % low).cast("int").alias("digit"), F.lit(low).alias("base")))
    moved = permute(number, key)
    date = F.date_format(F.date_add(F.lit(DATE_START).cast("date"), F.get(moved, 0) * low + F.get(moved, 1)), "yyyy-MM-dd")
    return F.when((day >= 0) & (day < high * low), date).otherwise(value)


def mail_pseudonym(value: Column, key: str) -> Column:
    """Letters and digits before the last dot permuted, case and punctuation kept."""
    name, ending = F.regexp_extract(value, r"^(.*)\.", 1), F.regexp_extract(value, r"(\.[^.]*)$", 1)
    code = F.transform(_characters(name, "[A-Za-z0-9]"), lambda c: F.ascii(c))
    first = lambda c: F.when(c >= 97, 97).when(c >= 65, 65).otherwise(48)
    number = F.transform(code, lambda c: F.struct((c - first(c)).alias("digit"),
                                                  F.when(c >= 65, 26).otherwise(10).alias("base")))
    moved = F.zip_with(permute(number, key), code, lambda d, c: F.char(d + first(c)))
    return F.concat(_put_back(name, "[A-Za-z0-9]", moved), ending)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, by what it looks like."""
    return (F.when(value.contains("@"), mail_pseudonym(value, key))
            .when(value.rlike(rf"^(?:{ADDRESS})$"), address_pseudonym(value, key))
            .when(value.rlike(rf"^(?:{DATE})$"), date_pseudonym(value, key))
            .when(value.rlike(r"^[+(]"), phone_pseudonym(value, key))
            .otherwise(card_pseudonym(value, key)))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """``docs`` with personal values in whole texts replaced, and how many were in ``count_col``.

    Card numbers, phone numbers, IP addresses, mail addresses and ISO dates are
    replaced wherever they occur, always by the same pseudonym under one
    ``key``.  Impossible dates and addresses, long numbers without a valid card
    checksum, and numbers that lack a phone number's country or area code or
    length are no such values and stay, as does all other text.  A null text
    stays null with a count of 0; repeated rows, nulls in other columns and empty
    tables need no special care.  A column named ``count_col`` is replaced.
    """
    text = F.col(f"`{text_col}`")
    # Most texts hold nothing personal: a plain look for a digit pair or an @ spares them the patterns.
    cards = F.when(text.rlike(CARD_START + CARDS[0] + CARD_END), card_numbers(text))
    others = "|".join((MAIL, ADDRESS, DATE, PHONE))
    pattern = F.when(F.size("_cards") > 0, F.concat(F.lit(f"{others}|{CARD_START}(?:"), F.array_join("_cards", "|"),
                                                    F.lit(f"){CARD_END}"))).otherwise(others)
    found = F.when(text.rlike(r"[0-9@]"), F.regexp_extract_all(text, F.concat(F.lit("("), "_pattern", F.lit(")")), F.lit(1)))
    split = docs.withColumn("_cards", cards).withColumn("_pattern", pattern).withColumn("_found", found)
    renamed = split.withColumn("_new", F.when(F.size("_found") > 0, F.transform(
        "_found", lambda value: pseudonym(value, key))))
    changed = F.size(F.filter(F.arrays_zip("_found", "_new"), lambda x: x["_found"] != x["_new"]))
    return (renamed.withColumn(count_col, F.when(F.col("_new").isNotNull(), changed).otherwise(0).cast("long"))
            .withColumn(text_col, F.when(F.col("_new").isNotNull(), _put_back(text, F.col("_pattern"), F.col("_new"))).otherwise(text))
            .drop("_cards", "_pattern", "_found", "_new"))


def pseudonymous_documents(spark: SparkSession, sf_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by linked pseudonyms.

    Without a ``key`` a random one is drawn and forgotten: values stay linked
    within the result, and nobody can lead them back.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymize(docs, key or secrets.token_hex(32))
