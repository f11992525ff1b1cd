"""Tables that change by adding a version, so that a stopped job leaves the last one whole.

A table's folder holds one folder per write and a log with one entry per
finished version, which names the folders that make it up.  The entry is
written last.  Nothing that an earlier run wrote is changed or deleted:
readers of the previous version are not disturbed, and folders that no wanted
version names can be removed by whoever looks after the storage.

One job at a time may write to a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = "_versions"
_ENTRY = "number long, folders array<string>, buckets int, schema string"


def newest(spark: SparkSession, table: str) -> Row | None:
    """The log entry of the newest finished version; None where the table has none.

    Any trouble in reading the log other than its absence is raised.
    """
    try:
        log = spark.read.schema(_ENTRY).option("mode", "FAILFAST").json(f"{table}/{LOG}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return log.orderBy(F.desc("number")).first()


def new_folder() -> str:
    return f"part-{uuid.uuid4().hex}"


def finish(spark: SparkSession, table: str, folders: list[str], buckets: int | None = None,
           schema: T.StructType | None = None) -> None:
    """Make ``folders`` (paths below the table's folder) the table's newest version."""
    last = newest(spark, table)
    entry = (last.number + 1 if last else 1, folders, buckets, schema.json() if schema else None)
    spark.createDataFrame([entry], _ENTRY).coalesce(1).write.mode("append").json(f"{table}/{LOG}")


def publish(spark: SparkSession, table: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, make it the table's newest version, and return its path."""
    folder = new_folder()
    write(f"{table}/{folder}")
    finish(spark, table, [folder])
    return f"{table}/{folder}"


def extend(spark: SparkSession, table: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder that joins the folders of the table's newest version."""
    last, folder = newest(spark, table), new_folder()
    write(f"{table}/{folder}")
    finish(spark, table, [*(last.folders if last else []), folder])


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of a Parquet table."""
    version = newest(spark, table)
    if version is None:
        raise FileNotFoundError(f"{table} has no finished version")
    reader = spark.read
    if version.schema:
        schema = T.StructType.fromJson(json.loads(version.schema))
        if not version.folders:
            return spark.createDataFrame([], schema)
        reader = reader.schema(schema)
    return reader.parquet(*[f"{table}/{folder}" for folder in version.folders])
