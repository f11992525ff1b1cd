"""Integrity audits and the typed load of the sales tables.

The sales schema declares keys, required columns, text widths and
references, but Parquet tables enforce none of them.  Each audit is a job
that returns the violations; ``sales_table_load`` writes typed tables and
sets rejected rows aside.  Declarations live in ``vitrine.sources.schemas``.

Per-table checks are single aggregations (one scan per table); key and
reference checks are aggregations and anti-joins on the key.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import warehouse_dir
from vitrine.sources import schemas as S
from vitrine.sources.published import publish
from vitrine.sources.tables import Tables, read_table


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot_counts(row: DataFrame, table: str, names: list[str], prefix: str, value: str) -> DataFrame:
    """Turn one aggregate row with columns ``prefix+name`` into (table, column, value) rows."""
    entries = [F.struct(F.lit(n).alias("column_name"), F.col(prefix + n).alias(value)) for n in names]
    return row.select(F.lit(table).alias("table_name"), F.explode(F.array(*entries)).alias("_e"),
                      *[c for c in row.columns if not c.startswith(prefix)]) \
        .select("table_name", "_e.column_name", f"_e.{value}",
                *[c for c in row.columns if not c.startswith(prefix)])


# ---------------------------------------------------------------------------
# Keys

def key_groups(df: DataFrame, key: str) -> DataFrame:
    """Key values that are null or repeated: number of rows and number of different rows.

    Keys alone are counted first, so only rows whose key repeats are shuffled
    whole and compared.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col(key).isNull() | (F.col("row_count") > 1))
    same = F.col("r.key").eqNullSafe(F.col(f"c.{key}"))
    rows = (df.select(F.col(key).alias("key"), F.struct(*df.columns).alias("row")).alias("r")
            .join(counts.alias("c"), same, "left_semi"))
    different = rows.distinct().groupBy("key").agg(F.count(F.lit(1)).alias("distinct_rows"))
    return (counts.alias("c").join(different.alias("r"), same)
            .select(F.col(f"c.{key}").alias(key), "row_count", "distinct_rows"))


def audit_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key values that are null or appear in more than one row, per table."""
    t = Tables(spark, folder)
    out = []
    for table, key in S.PRIMARY_KEYS.items():
        groups = key_groups(t.get(table), key)
        out.append(groups.select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
                                 "row_count", "distinct_rows",
                                 (F.col("distinct_rows") == 1).alias("exact_copies_only")))
    return _union_all(out)


AUDIT_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
       count(DISTINCT ({', '.join(f.name for f in S.SALES_SCHEMAS[table].fields)})) AS distinct_rows,
       count(DISTINCT ({', '.join(f.name for f in S.SALES_SCHEMAS[table].fields)})) = 1 AS exact_copies_only
FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for table, key in S.PRIMARY_KEYS.items())


def missing_references(t: Tables) -> list[tuple[str, str, DataFrame]]:
    """Per declared reference: (child table, child column, values without a parent and their row counts).

    Child rows are counted per value before the values are looked up.
    """
    out = []
    for child, col, parent, pcol in S.FOREIGN_KEYS:
        parents = t.get(parent).select(F.col(pcol).alias(col)).where(F.col(col).isNotNull()).distinct()
        values = t.get(child).where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
        out.append((child, col, values.join(parents, col, "left_anti")))
    return out


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Referenced values that do not exist in the parent table, with the number of child rows."""
    t = Tables(spark, folder)
    out = []
    for child, col, values in missing_references(t):
        out.append(values.select(F.lit(f"{child}.{col}").alias("relation"),
                                 F.col(col).cast("bigint").alias("missing_value"), "row_count"))
    return _union_all(out)


AUDIT_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{child}.{col}' AS relation, c.{col} AS missing_value, count(*) AS row_count
FROM {child} c WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)
GROUP BY c.{col}"""
    for child, col, parent, pcol in S.FOREIGN_KEYS)


# ---------------------------------------------------------------------------
# Required columns and widths

def audit_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per required column, with the table's row count (one scan per table)."""
    t = Tables(spark, folder)
    out = []
    for table in S.SALES_SCHEMAS:
        req = S.required_columns(table)
        row = t.get(table).agg(F.count(F.lit(1)).alias("row_count"),
                               *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in req])
        out.append(_unpivot_counts(row, table, req, "_n_", "null_count")
                   .select("table_name", "column_name", "null_count", "row_count"))
    return _union_all(out)


AUDIT_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) AS row_count FROM {table}"
    for table in S.SALES_SCHEMAS for c in S.required_columns(table))


def audit_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Values longer than the declared width (in characters), per text column."""
    t = Tables(spark, folder)
    out = []
    for table, widths in S.TEXT_WIDTHS.items():
        if not widths:
            continue
        aggs = []
        for c, w in widths.items():
            aggs += [F.count_if(F.char_length(c) > w).alias(f"_t_{c}"),
                     F.max(F.char_length(c)).cast("int").alias(f"_m_{c}")]
        row = t.get(table).agg(*aggs)
        entries = [F.struct(F.lit(c).alias("column_name"), F.lit(w).cast("int").alias("declared_width"),
                            F.col(f"_t_{c}").alias("too_long"), F.col(f"_m_{c}").alias("max_length"))
                   for c, w in widths.items()]
        out.append(row.select(F.lit(table).alias("table_name"), F.explode(F.array(*entries)).alias("_e"))
                   .select("table_name", "_e.*"))
    return _union_all(out)


AUDIT_MAX_LENGTH_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, {w} AS declared_width, "
    f"count(*) FILTER (WHERE length({c}) > {w}) AS too_long, CAST(max(length({c})) AS INTEGER) AS max_length "
    f"FROM {table}"
    for table, widths in S.TEXT_WIDTHS.items() for c, w in widths.items())


def _null_violation(table: str) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in S.required_columns(table)])


def _width_violation(table: str) -> Column:
    widths = S.TEXT_WIDTHS[table]
    if not widths:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.coalesce(F.char_length(c) > w, F.lit(False)) for c, w in widths.items()])


def table_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """One integrity summary per sales table: repeats, key, reference, null and width violations.

    Each table is first grouped into its distinct rows with a copy count (one
    shuffle, with map-side merging of copies); the key, reference, null and
    width checks then run on the distinct rows and are weighted by their
    copies, so repeated rows are counted each time without being shuffled
    again.
    """
    t = Tables(spark, folder)
    parents = {}
    for child, col, parent, pcol in S.FOREIGN_KEYS:
        parents.setdefault(child, []).append((col, parent, pcol))
    out = []
    for table in S.SALES_SCHEMAS:
        df = t.get(table)
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        key = S.PRIMARY_KEYS.get(table)
        if key:
            shared = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
                      .where(F.col("_versions") > 1).select(key, F.lit(True).alias("_shared")))
            rows = (rows.join(shared, key, "left")
                    .withColumn("_key_bad", F.col(key).isNull() | F.coalesce(F.col("_shared"), F.lit(False))))
        else:
            rows = rows.withColumn("_key_bad", F.lit(False))
        orphan = F.lit(False)
        for i, (col, parent, pcol) in enumerate(parents.get(table, [])):
            keys = (t.get(parent).select(F.col(pcol).alias(f"_p{i}")).where(F.col(f"_p{i}").isNotNull())
                    .distinct().withColumn(f"_found{i}", F.lit(True)))
            rows = rows.join(keys, F.col(col) == F.col(f"_p{i}"), "left")
            orphan = orphan | (F.col(col).isNotNull() & F.col(f"_found{i}").isNull())

        def weighted(flag):
            return F.coalesce(F.sum(F.when(flag, F.col("_copies"))), F.lit(0)).cast("bigint")
        out.append(rows.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("exact_repeats"),
            weighted(F.col("_key_bad")).alias("key_violations"),
            weighted(orphan).alias("orphan_rows"),
            weighted(_null_violation(table)).alias("null_violations"),
            weighted(_width_violation(table)).alias("width_violations"))
            .select(F.lit(table).alias("table_name"), "row_count", "exact_repeats", "key_violations",
                    "orphan_rows", "null_violations", "width_violations"))
    return _union_all(out)


def _integrity_sql() -> str:
    parts = []
    for table, schema in S.SALES_SCHEMAS.items():
        cols = ", ".join(f.name for f in schema.fields)
        key = S.PRIMARY_KEYS.get(table)
        if key:
            key_bad = (f"(t.{key} IS NULL OR t.{key} IN (SELECT {key} FROM {table} GROUP BY {key} "
                       f"HAVING count(DISTINCT ({cols})) > 1))")
        else:
            key_bad = "false"
        refs = [f"(t.{col} IS NOT NULL AND t.{col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL))"
                for child, col, parent, pcol in S.FOREIGN_KEYS if child == table]
        orphan = " OR ".join(refs) if refs else "false"
        nulls = " OR ".join(f"t.{c} IS NULL" for c in S.required_columns(table))
        widths = S.TEXT_WIDTHS[table]
        wide = " OR ".join(f"coalesce(length(t.{c}) > {w}, false)" for c, w in widths.items()) or "false"
        parts.append(f"""SELECT '{table}' AS table_name, count(*) AS row_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS exact_repeats,
  count(*) FILTER (WHERE {key_bad}) AS key_violations, count(*) FILTER (WHERE {orphan}) AS orphan_rows,
  count(*) FILTER (WHERE {nulls}) AS null_violations, count(*) FILTER (WHERE {wide}) AS width_violations
FROM {table} t""")
    return " UNION ALL ".join(parts)


TABLE_INTEGRITY_REPORT_SQL = _integrity_sql()


# ---------------------------------------------------------------------------
# Typed load with rejects

def distinct_rows_with_copies(df: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` with ``_copies``, the number of rows equal to each."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def reject_reasons(rows: DataFrame, table: str) -> DataFrame:
    """Add ``reasons`` (array of strings, empty when accepted) to distinct rows of a table.

    ``rows`` are distinct rows (see ``distinct_rows_with_copies``); a key held
    by more than one of them is in conflict.
    """
    key = S.PRIMARY_KEYS.get(table)
    checks: list[tuple[str, Column]] = [
        (f"null:{c}", F.col(c).isNull()) for c in S.required_columns(table)]
    checks += [(f"too_long:{c}", F.coalesce(F.char_length(c) > w, F.lit(False)))
               for c, w in S.TEXT_WIDTHS[table].items()]
    if key:
        shared = (rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
                  .where(F.col("_versions") > 1).select(key, F.lit(True).alias("_shared")))
        rows = rows.join(shared, key, "left")
        checks.append((f"key_conflict:{key}", F.coalesce(F.col("_shared"), F.lit(False))))
    else:
        rows = rows.withColumn("_shared", F.lit(None).cast("boolean"))
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull())
    return rows.withColumn("reasons", reasons).drop("_shared")


def load_sales_tables(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write one typed table per sales table under ``target`` and the rejected
    rows (with the source table, every reason and their number of copies)
    beside it; return the load summary.  A rerun adds the next version of both.

    Rows are grouped into distinct rows first, so accepted rows are written
    once each and the checks run on distinct rows only.
    """
    t = Tables(spark, folder)
    summaries = []
    for table, schema in S.SALES_SCHEMAS.items():
        src = t.get(table)
        typed = src.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        cols = typed.columns
        # Both outputs come from the same flagged rows; keep them for the two
        # writes (a lost block is recomputed from the source).
        flagged = reject_reasons(distinct_rows_with_copies(typed), table).persist(StorageLevel.MEMORY_AND_DISK)
        accepted = flagged.where(F.size("reasons") == 0).select(*cols)
        rejected = flagged.where(F.size("reasons") > 0).select(
            *cols, "reasons", F.col("_copies").alias("copies"), F.lit(table).alias("source_table"))
        accepted_at = publish(spark, f"{target}/{table}", accepted.write.parquet)
        rejected_at = publish(spark, f"{target}/{table}_rejected", rejected.write.parquet)
        flagged.unpersist()
        loaded = spark.read.parquet(accepted_at).select(F.count(F.lit(1))).scalar()
        rejects = (spark.read.parquet(rejected_at)
                   .select(F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint")).scalar())
        read = src.agg(F.count(F.lit(1)).alias("rows_read"))
        summaries.append(read.select(F.lit(table).alias("table_name"), "rows_read",
                                     loaded.alias("rows_loaded"), rejects.alias("rows_rejected")))
    return _union_all(summaries)


def sales_table_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Typed load of the sales tables into the warehouse (or ``target``)."""
    return load_sales_tables(spark, folder, target or f"{warehouse_dir(spark)}/sales_typed")


def _load_sql() -> str:
    parts = []
    for table, schema in S.SALES_SCHEMAS.items():
        cols = ", ".join(f.name for f in schema.fields)
        key = S.PRIMARY_KEYS.get(table)
        conds = [f"{c} IS NULL" for c in S.required_columns(table)]
        conds += [f"coalesce(length({c}) > {w}, false)" for c, w in S.TEXT_WIDTHS[table].items()]
        if key:
            conds.append(f"({key} IS NOT NULL AND {key} IN (SELECT {key} FROM {table} GROUP BY {key} "
                         f"HAVING count(DISTINCT ({cols})) > 1))")
        bad = " OR ".join(conds)
        parts.append(f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} WHERE NOT ({bad}))) AS rows_loaded,
  (SELECT count(*) FROM {table} WHERE {bad}) AS rows_rejected""")
    return " UNION ALL ".join(parts)


SALES_TABLE_LOAD_SQL = _load_sql()


# ---------------------------------------------------------------------------
# Shapes and cardinalities

SHAPE_TABLES = ("shoppers", "categories", "item_versions", "purchases", "search_specs", "search_responses",
                "detail_responses", "listings", "listing_exports", "indicator_values")


def table_shape(spark: SparkSession, folder: str, tables=SHAPE_TABLES) -> DataFrame:
    """Row and top-level column counts of every table (Parquet counts come from footers)."""
    out = []
    for name in tables:
        df = read_table(spark, folder, name)
        out.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count",
                           F.lit(len(df.columns)).cast("int").alias("column_count")))
    return _union_all(out)


def exact_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct non-null values and null count of every purchase column.

    Each column is read and counted on its own, so no row is copied per column.
    """
    p = Tables(spark, folder).purchases
    return _union_all([
        p.groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count(c).alias("distinct_count"),
             F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_n"))), F.lit(0)).alias("null_count"))
        .select(F.lit(c).alias("column_name"), "distinct_count", "null_count") for c in p.columns])


EXACT_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM purchases"
    for c in [f.name for f in S.PURCHASES.fields])


def approx_cardinality(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values per purchase column, exact null counts.

    The columns are unpivoted into (column, 64-bit hash of the value) rows so
    a single sketch per column is updated by one narrow aggregation; a sketch
    per column side by side in one wide buffer is much slower to update.
    """
    p = Tables(spark, folder).purchases
    cols = p.columns
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h")) for c in cols]
    long = p.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    return (long.groupBy("column_name")
            .agg(F.approx_count_distinct("h", rsd).alias("approx_distinct"),
                 F.count_if(F.col("h").isNull()).alias("null_count")))


def approx_buyers_per_seller_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers per seller and month, within any approximation bound.

    With many small (seller, month) groups a HyperLogLog sketch per group
    costs more than the values it summarizes: every group carries thousands
    of registers through the shuffle.  The exact two-level distinct count
    shuffles each (group, buyer) pair once, spreads a busy seller's month over
    many tasks by buyer, and answers exactly.
    """
    p = Tables(spark, folder).purchases
    return (p.groupBy("seller_id", F.year("ordered_at").cast("int").alias("year"),
                      F.month("ordered_at").cast("int").alias("month"))
            .agg(F.count_distinct("buyer_id").alias("buyers")))


QUANTILE_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_item_price_quantiles(spark: SparkSession, folder: str, probabilities=QUANTILE_PROBABILITIES,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate price quantiles over every version row (rank error about n / accuracy)."""
    iv = Tables(spark, folder).item_versions
    ps = [float(p) for p in probabilities]
    q = iv.agg(F.percentile_approx("price", ps, accuracy).alias("_q"))
    return (q.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"),
                                            F.col("_q").alias("value"))).alias("_e"))
            .select(F.col("_e.p").alias("p"), F.col("_e.value").cast("decimal(18,2)").alias("value")))


def approx_top_items(spark: SparkSession, folder: str, phi: float = 0.01) -> DataFrame:
    """Items holding at least a ``phi`` share of all orders.

    An item has at least as many rows as orders, so plain row counts leave few
    candidates (about ``1 / phi``).  Only their orders are counted exactly, a
    two-level aggregation that spreads a hot item over many tasks.
    """
    p = Tables(spark, folder).purchases.where(F.col("item_id").isNotNull())
    total = p.select(F.count_distinct("order_id")).scalar()
    candidates = (p.groupBy("item_id").agg(F.count(F.lit(1)).alias("rows"))
                  .where(F.col("rows") >= F.lit(phi) * total).select("item_id"))
    counts = (p.join(candidates, "item_id", "left_semi").groupBy("item_id")
              .agg(F.count_distinct("order_id").alias("order_count")))
    return counts.where(F.col("order_count") >= F.lit(phi) * total).select("item_id", "order_count")


# Top-level column counts of the tables as landed.
_SHAPE_COLUMNS = {"shoppers": 15, "categories": 4, "item_versions": 10, "purchases": 8, "search_specs": 4,
                  "search_responses": 4, "detail_responses": 4, "listings": 9, "listing_exports": 20,
                  "indicator_values": 6}

TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({n} AS INTEGER) AS column_count FROM {t}"
    for t, n in _SHAPE_COLUMNS.items())


APPROX_BUYERS_PER_SELLER_MONTH_SQL = """
SELECT seller_id, CAST(year(ordered_at) AS INTEGER) AS year, CAST(month(ordered_at) AS INTEGER) AS month,
       count(DISTINCT buyer_id) AS buyers
FROM purchases GROUP BY ALL
"""

APPROX_TOP_ITEMS_SQL = """
WITH p AS (SELECT order_id, item_id FROM purchases WHERE item_id IS NOT NULL)
SELECT item_id, count(DISTINCT order_id) AS order_count FROM p GROUP BY item_id
HAVING count(DISTINCT order_id) >= 0.01 * (SELECT count(DISTINCT order_id) FROM p)
"""
