"""Sizes that earlier forms of the jobs could not take."""

import numpy as np
from pyspark.sql import functions as F

from vitrine.plans.categories import category_paths
from vitrine.plans.models import fit_and_score, price_training_rows


def test_category_chain_of_130_levels(spark):
    rows = [(i, i - 1 if i else None, f"c{i}", None) for i in range(130)] + [(500, 501, "x", "x"), (501, 500, "y", "y"),
                                                                            (600, 999, "z", "z")]
    cats = spark.createDataFrame(rows, "category_id long, parent_id long, category_name string, category_path string")
    got = {r.category_id: r for r in category_paths(cats).collect()}
    assert got[129].depth == 129 and got[129].computed_path == " > ".join(f"c{i}" for i in range(130))
    assert (got[500].status, got[501].status, got[600].status) == ("cycle", "cycle", "broken")
    assert len(got) == len(rows)


def test_price_model_takes_4500_brands(spark):
    n = 9000
    exports = spark.range(n).select(
        F.col("id").alias("row_index"), F.concat(F.lit("brand"), F.col("id") % 4500).alias("brand"),
        F.exp(8 + F.col("id") % 4500 / 1500).cast("decimal(18,2)").alias("price"), F.lit("2015").alias("vehicle_year"),
        (F.col("id") % 7 * 1000.0).alias("kilometers"), F.lit("manual").alias("transmission_type"))
    rows = price_training_rows(exports)
    scored = fit_and_score(rows, rows).join(rows.select("row_index", "log_price"), "row_index").toPandas()
    assert len(scored) == n
    assert np.corrcoef(np.log(scored.predicted_price), scored.log_price)[0, 1] > 0.95
