"""Physical plans have the shape the jobs are written for."""

from vitrine.plans import api, sales


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_the_scan(spark, data_root):
    plan = _plan(sales.orders_in_period(spark, f"{data_root}/sf0.001", 2020, 1))
    assert "PushedFilters: [IsNotNull(ordered_at), GreaterThanOrEqual(ordered_at," in plan


def test_top_n_per_month_limits_before_the_shuffle(spark, data_root):
    df = sales.monthly_top_sellers(spark, f"{data_root}/sf0.001")
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(sales.seller_order_counts(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<order_id:bigint,seller_id:bigint>" in plan


def test_no_python_outside_the_fetch_stage(spark, data_root):
    for df in (api.listing_export(spark, f"{data_root}/sf0.001", target=None),
               sales.order_price_at_order_time(spark, f"{data_root}/sf0.001")):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
