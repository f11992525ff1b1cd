"""Text formats at the edges: JSON Lines landing and semicolon CSV exports.

Parquet is used between stages; text is only what other tools exchange.

* Landed documents are JSON Lines (one document per line, UTF-8), so a file
  splits across tasks and one bad record cannot make a whole file unreadable
  -- unlike a single indented JSON array.
* The flat export is ';'-separated UTF-8 with a header and the export index
  first.  Null is written as an empty field; outer spaces, accents, ';' and
  quotes inside text survive a round trip because the writer's trimming is
  turned off and quotes are doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 250_000) -> None:
    """Write a new ';'-separated UTF-8 CSV folder with a header in each file.

    A file whose texts may span lines is read by one task, so none gets more
    than ``rows_per_file`` rows.
    """
    df.write.options(**CSV_OPTIONS).option("quoteAll", "false").option("maxRecordsPerFile", rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with an explicit schema.

    Quoted fields may span lines, so each file is parsed whole; parallelism
    comes from the folder's many part files.
    """
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
            .schema(schema).csv(path))


# Spark writes milliseconds by default.
JSON_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def write_json_lines(df: DataFrame, path: str) -> None:
    """Land rows as a new folder of UTF-8 JSON Lines."""
    df.write.option("encoding", "UTF-8").options(**JSON_TIMES).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "PERMISSIVE").options(**JSON_TIMES).json(path)


def is_json_object(body: Column) -> Column:
    """The text is one complete JSON object (not null, not an array, not truncated) and nothing else.

    Spark's JSON functions stop reading after the first value.  Text behind the
    object breaks the array or the object that is put around it here.
    """
    alone = ((F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1)
             & F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}"))).isNotNull())
    return F.coalesce(F.json_object_keys(body).isNotNull() & alone, F.lit(False))


def read_search_specs(spark: SparkSession, path: str) -> DataFrame:
    """Saved searches from JSON files that each hold an array of {q, category, limit} objects.

    Each search has its ``position`` in the array, from 0, and a ``spec_id`` made
    of its file and position, so the ids are stable across reruns.
    """
    spec = T.StructType([T.StructField("q", T.StringType()), T.StructField("category", T.StringType()),
                         T.StructField("limit", T.IntegerType())])
    whole = spark.read.text(path, wholetext=True).withColumn("_file", F.input_file_name())
    docs = whole.select("_file", F.posexplode(F.from_json(F.col("value"), T.ArrayType(spec))).alias("_pos", "_s"))
    spec_id = F.xxhash64(F.col("_file"), F.col("_pos"))
    return docs.where(F.col("_s").isNotNull()).select(
        spec_id.alias("spec_id"), F.col("_pos").cast("long").alias("position"), "_s.q", "_s.category", "_s.limit")


INDICATOR_CSV_COLUMNS = ("country_name", "country_code", "indicator_name", "indicator_code", "year", "value_text")


def read_indicator_csv(spark: SparkSession, path: str) -> DataFrame:
    """Published yearly indicator files: ';'-separated UTF-8 with a byte-order mark, a
    title-case header (Country Name; Country Code; Indicator Name; Indicator Code; Year;
    Value) and values in Brazilian format.

    Columns are taken by position and values are kept as text, in the shape of
    the ``indicator_values`` table, so ``vitrine.plans.indicators.parse_values``
    reads them exactly.  (Spark's own locale parsing silently turns
    '1.234,5' into null in a double column.)
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in INDICATOR_CSV_COLUMNS])
    raw = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    # The byte-order mark sits on the header line, which the reader skips.
    return raw.select(*INDICATOR_CSV_COLUMNS[:4], F.trim(F.col("year")).try_cast("int").alias("year"),
                      "value_text")
