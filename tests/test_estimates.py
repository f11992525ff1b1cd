"""Queries without an exact SQL statement, checked against brute force or held-out data."""

import json

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from vitrine.plans import api, listings, models, quality


def _within(est, exact):
    return abs(est - exact) <= (1 if exact < 100 else 0.05 * exact)


def test_cardinality_sketch_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {r.column_name: r for r in quality.exact_cardinality(spark, folder).collect()}
    for r in quality.approx_cardinality(spark, folder).collect():
        assert _within(r.approx_distinct, exact[r.column_name].distinct_count)
        assert r.null_count == exact[r.column_name].null_count


def test_buyers_per_seller_month_bounds(spark, data_root):
    folder = f"{data_root}/odd"
    approx = quality.approx_buyers_per_seller_month(spark, folder).toPandas()
    p = pd.read_parquet(f"{folder}/purchases.parquet")
    p["year"], p["month"] = p.ordered_at.dt.year, p.ordered_at.dt.month
    exact = p.groupby(["seller_id", "year", "month"]).buyer_id.nunique().rename("exact").reset_index()
    merged = approx.merge(exact, on=["seller_id", "year", "month"], how="outer")
    assert len(merged) == len(approx) == len(exact)
    assert all(_within(a, e) for a, e in zip(merged.buyers, merged.exact))


def test_price_quantiles_rank_bound(spark, data_root):
    folder = f"{data_root}/sf0.01"
    prices = np.sort(pd.read_parquet(f"{folder}/item_versions.parquet").price.dropna().astype(float).values)
    n = len(prices)
    for r in quality.approx_item_price_quantiles(spark, folder).collect():
        ranks = np.nonzero(prices == float(r.value))[0] + 1
        assert len(ranks) and np.any(np.abs(ranks - r.p * n) <= 0.01 * n)


def test_top_items_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    p = pd.read_parquet(f"{folder}/purchases.parquet").dropna(subset=["item_id"])
    n = p.order_id.nunique()
    counts = p.groupby("item_id").order_id.nunique()
    got = {r.item_id: r.order_count for r in quality.approx_top_items(spark, folder).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[i] >= (0.01 - 0.005) * n and abs(got[i] - counts[i]) <= 0.005 * n for i in got)


def test_guide_price_estimates_on_held_out_rows(spark, data_root):
    exports = spark.read.parquet(f"{data_root}/sf0.01/listing_exports.parquet")
    known = exports.where(F.col("fipe_price") > 0)
    train, held = known.randomSplit([0.8, 0.2], seed=11)
    hidden = held.withColumn("fipe_price", F.lit(0).cast("decimal(18,2)"))
    est = models.estimate_guide_prices(exports.join(held.select("row_index"), "row_index", "left_anti")
                                       .unionByName(hidden), labelled=train)
    scored = est.join(held.select("row_index", "fipe_price"), "row_index").toPandas()
    assert len(scored) == held.count()
    assert scored.estimated_guide.isna().mean() <= 0.05
    ok = scored.dropna()
    mdape = (abs(ok.estimated_guide.astype(float) - ok.fipe_price.astype(float)) / ok.fipe_price.astype(float)).median()
    assert mdape <= 0.10


def test_price_model_held_out_r2(spark, data_root):
    rows = models.price_training_rows(spark.read.parquet(f"{data_root}/sf0.01/listing_exports.parquet"))
    train, held = rows.randomSplit([0.8, 0.2], seed=5)
    scored = models.fit_and_score(train, held).join(held.select("row_index", "log_price"), "row_index").toPandas()
    assert (scored.predicted_price > 0).all()
    resid = scored.log_price - np.log(scored.predicted_price)
    r2 = 1 - (resid ** 2).sum() / ((scored.log_price - scored.log_price.mean()) ** 2).sum()
    assert r2 >= 0.5


def test_pivot_and_conflicts_match_pandas(spark, data_root):
    folder = f"{data_root}/odd"
    pdf = pd.read_parquet(f"{folder}/listings.parquet")
    piv = listings.attribute_pivot(spark, folder).toPandas().set_index("id")
    expected = {}
    for _, r in pdf.iterrows():
        attrs = r.attributes if r.attributes is not None else []
        first = {}
        for a in attrs:
            if a is None or a["id"] is None:
                continue
            name = a["id"].lower()  # ids that differ only in case share a column
            if first.get(name) is None:
                first[name] = a["value_name"]
        for k, v in first.items():
            cell = expected.setdefault((r.id, k), [])
            if v is not None:
                cell.append(v)
    for (lid, k), values in expected.items():
        got = piv.loc[lid, k]
        assert (got is None and not values) or got == min(values)
    conflicts = {r.id: r for r in listings.listing_conflicts(spark, folder).collect()}
    counts = pdf.id.value_counts()
    assert set(conflicts) == set(counts[counts > 1].index)
    for lid, r in conflicts.items():
        copies = pdf[pdf.id == lid].drop(columns="id").astype(str)
        assert r.row_count == counts[lid]
        assert r.differing_fields == sorted(c for c in copies.columns if copies[c].nunique() > 1)


def test_fetch_failures_match_pandas(spark, data_root):
    folder = f"{data_root}/odd"

    def usable(body):
        if body is None:
            return False
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    frames = []
    for stage, name, key in (("search", "search_responses", "spec_id"), ("detail", "detail_responses", "listing_id")):
        t = pd.read_parquet(f"{folder}/{name}.parquet")
        t["stage"], t["key"] = stage, t[key].astype(str)
        t["bad"] = ~t.body.map(usable)
        t["good"] = (t.http_status == 200) & ~t.bad
        frames.append(t[["stage", "key", "http_status", "bad", "good"]])
    calls = pd.concat(frames)
    ever = calls.groupby(["stage", "key"]).good.any().rename("ever").reset_index()
    calls = calls.merge(ever, on=["stage", "key"])
    expected = {}
    for (stage, status), g in calls.groupby(["stage", "http_status"]):
        expected[(stage, status)] = (len(g), int(g.bad.sum()), g.key.nunique(), g[~g.ever].key.nunique())
    got = {(r.stage, r.http_status): (r.attempts, r.bad_bodies, r.distinct_keys, r.never_succeeded)
           for r in api.fetch_failure_report(spark, folder).collect()}
    assert got == expected


def test_price_outlier_scores_match_pandas(spark, data_root):
    exports = spark.read.parquet(f"{data_root}/sf0.01/listing_exports.parquet")
    scored = models.price_residuals(exports).toPandas()
    for brand, g in scored.groupby("brand"):
        med = np.median(g.residual)
        mad = np.median(np.abs(g.residual - med))
        assert abs(g.brand_median.iloc[0] - med) < 1e-9 and abs(g.brand_mad.iloc[0] - mad) < 1e-9
        if mad > 0:
            assert np.allclose(g.robust_z, (g.residual - med) / (1.4826 * mad))
    flagged = set(models.listing_price_outliers(spark, f"{data_root}/sf0.01").toPandas().row_index)
    assert flagged == set(scored[scored.robust_z.abs() > 3.5].row_index)
