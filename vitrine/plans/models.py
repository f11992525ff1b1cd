"""Estimates learned from the flat listing export.

* ``guide_price_imputation``: the guide price of a listing is close to a
  fixed share of its asking price, and that share varies by brand and
  vehicle year.  Unknown guide prices (stored as 0) are estimated as the
  asking price times the median guide/asking ratio of comparable listings
  (same brand and year, else same brand, else all), falling back to the
  median guide price of the same brand and model when the asking price is
  missing.  Medians are approximate quantile sketches per group, so the
  work is one aggregation regardless of group sizes.
* ``listing_price_model``: a linear model of log asking price on brand,
  vehicle year, mileage and transmission, fitted with Spark ML (gradients
  are aggregated across the cluster; only the coefficient vector, of a fixed
  size, lives on the driver).
* ``listing_price_outliers``: listings far from that model's estimate,
  judged against the spread of their own brand.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.stats import exact_quantiles
from vitrine.sources.tables import Tables

RATIO_LEVELS = (("brand", "vehicle_year"), ("brand",), ())


def _median(c: str):
    return F.percentile_approx(F.col(c), 0.5, 10000)


def estimate_guide_prices(exports: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Estimated guide price of every row whose guide price is unknown (0).

    ``labelled`` are the rows to learn from (default: rows with a known guide
    price); passing a subset lets callers hold rows out to measure accuracy.
    """
    if labelled is None:
        labelled = exports.where(F.col("fipe_price") != 0)
    known = labelled.where(F.col("fipe_price") > 0).select(
        "brand", "model", "vehicle_year", F.col("fipe_price").cast("double").alias("guide"),
        F.try_divide(F.col("fipe_price").cast("double"), F.nullif(F.col("price").cast("double"), F.lit(0.0)))
        .alias("ratio"))
    targets = exports.where(F.col("fipe_price") == 0).select(
        "row_index", "brand", "model", "vehicle_year", F.col("price").cast("double").alias("price"))

    ratio_cols = []
    for i, level in enumerate(RATIO_LEVELS):
        ratios = known.where(F.col("ratio").isNotNull()).groupBy(*level).agg(_median("ratio").alias(f"_r{i}"))
        if level:
            targets = targets.join(ratios, list(level), "left")
        else:
            targets = targets.withColumn(f"_r{i}", ratios.select(f"_r{i}").scalar())
        ratio_cols.append(F.col(f"_r{i}"))
    by_model = known.groupBy("brand", "model").agg(_median("guide").alias("_g_model"))
    by_brand = known.groupBy("brand").agg(_median("guide").alias("_g_brand"))
    targets = targets.join(by_model, ["brand", "model"], "left").join(by_brand, ["brand"], "left")

    from_price = F.when(F.col("price") > 0, F.col("price") * F.coalesce(*ratio_cols))
    estimate = F.coalesce(from_price, F.col("_g_model"), F.col("_g_brand"))
    return targets.select("row_index", F.when(estimate > 0, estimate).cast("decimal(18,2)").alias("estimated_guide"))


def guide_price_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the unknown guide price of listings from comparable listings."""
    return estimate_guide_prices(Tables(spark, folder).listing_exports)


def price_training_rows(exports: DataFrame) -> DataFrame:
    return (exports.where((F.col("price") > 0) & F.col("brand").isNotNull() & F.col("kilometers").isNotNull())
            .select("row_index", "brand", "kilometers",
                    F.col("vehicle_year").try_cast("double").alias("year"),
                    F.coalesce(F.col("transmission_type"), F.lit("unknown")).alias("transmission"),
                    F.log(F.col("price").cast("double")).alias("log_price")))


def price_model_pipeline() -> Pipeline:
    """Log-price linear model: brand and transmission as hashed indicators, year and mileage.

    Hashing needs no list of brands, so their number is not limited.
    """
    return Pipeline(stages=[
        FeatureHasher(inputCols=["brand", "transmission"], outputCol="_kinds", numFeatures=1 << 15),
        Imputer(inputCols=["year"], outputCols=["_year"], strategy="mean"),
        VectorAssembler(inputCols=["_kinds", "_year", "kilometers"], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="log_price", predictionCol="_log_pred",
                         solver="l-bfgs", regParam=1e-6),
    ])


def fit_and_score(train: DataFrame, score: DataFrame) -> DataFrame:
    model = price_model_pipeline().fit(train)
    return model.transform(score).select("row_index", F.exp("_log_pred").alias("predicted_price"))


def listing_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the price model on the export and score every training row."""
    rows = price_training_rows(Tables(spark, folder).listing_exports)
    return fit_and_score(rows, rows)


def price_residuals(exports: DataFrame) -> DataFrame:
    """Every training row with its model estimate and a robust score of how far it is.

    ``residual`` is log(price) minus log(estimate); within each brand it is
    centred on the brand's median residual and scaled by 1.4826 times the
    median absolute deviation (a robust standard deviation).  Medians are
    exact, computed with the distributed quantile operator.
    """
    rows = price_training_rows(exports)
    scored = (fit_and_score(rows, rows).join(rows.select("row_index", "brand", "log_price"), "row_index")
              .withColumn("residual", F.col("log_price") - F.log("predicted_price")))
    center = (exact_quantiles(scored, "residual", [0.5], groups=["brand"])
              .select("brand", F.col("quantile").alias("brand_median")))
    spread = scored.join(center, "brand").withColumn("_dev", F.abs(F.col("residual") - F.col("brand_median")))
    mad = (exact_quantiles(spread, "_dev", [0.5], groups=["brand"])
           .select("brand", F.col("quantile").alias("brand_mad")))
    scale = F.lit(1.4826) * F.col("brand_mad")
    return (spread.join(mad, "brand")
            .select("row_index", "brand", F.exp("log_price").alias("price"), "predicted_price", "residual",
                    "brand_median", "brand_mad",
                    F.try_divide(F.col("residual") - F.col("brand_median"), F.nullif(scale, F.lit(0.0)))
                    .alias("robust_z")))


def listing_price_outliers(spark: SparkSession, folder: str, threshold: float = 3.5) -> DataFrame:
    """Listings whose asking price is far from the model's estimate for comparable cars.

    A listing is reported when its robust score (see ``price_residuals``) is
    above ``threshold`` in absolute value.
    """
    scored = price_residuals(Tables(spark, folder).listing_exports)
    return scored.where(F.abs(F.col("robust_z")) > threshold).select(
        "row_index", "brand", "price", "predicted_price", "residual", "robust_z")
