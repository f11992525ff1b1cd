"""Jobs against their DuckDB statements on the smallest tables and the odd-rows copy."""

import datetime as dt

import duckdb
import pytest

from tests.helpers import rows, same
from vitrine.plans import (
    api, buyers, categories, exploration, indicators, listings, quality, recommendations, sales, sales_facts, snapshots,
)
from vitrine.sources.tables import Tables

VIEWS = ("shoppers", "categories", "item_versions", "purchases", "search_specs", "search_responses",
         "detail_responses", "listings", "listing_exports", "indicator_values")
AS_OF = dt.date(2024, 2, 29)

def _missing_calls(spark, folder):
    t = Tables(spark, folder)
    return api.missing_calls(t.search_specs, t.search_responses, t.detail_responses)


CASES = {
    "listing_lifecycle": (api.listing_lifecycle, api.LISTING_LIFECYCLE_SQL),
    "buyer_cohort_retention": (buyers.buyer_cohort_retention, buyers.BUYER_COHORT_RETENTION_SQL),
    "internet_growth_drivers": (indicators.internet_growth_drivers, indicators.INTERNET_GROWTH_DRIVERS_SQL),
    "missing_calls": (_missing_calls, api.MISSING_CALLS_SQL),
    "searches_to_export": (api.searches_to_export, api.SEARCHES_TO_EXPORT_SQL),
    "related_items": (recommendations.related_items, recommendations.RELATED_ITEMS_SQL),
    "buyer_recommendations": (recommendations.buyer_recommendations, recommendations.BUYER_RECOMMENDATIONS_SQL),
    "sales_fact_table": (sales_facts.sales_fact_table, sales_facts.SALES_FACT_TABLE_SQL),
    "item_daily_history": (snapshots.item_daily_history, snapshots.ITEM_DAILY_HISTORY_SQL),
    "monthly_top_sellers": (sales.monthly_top_sellers, sales.MONTHLY_TOP_SELLERS_SQL),
    "seller_month_rank": (sales.seller_month_rank, sales.SELLER_MONTH_RANK_SQL),
    "order_price_at_order_time": (sales.order_price_at_order_time, sales.ORDER_PRICE_AT_ORDER_TIME_SQL),
    "seller_monthly_scorecard": (sales.seller_monthly_scorecard, sales.SELLER_MONTHLY_SCORECARD_SQL),
    "item_price_changes": (sales.item_price_changes, sales.ITEM_PRICE_CHANGES_SQL),
    "birthday_customers": (lambda s, d: sales.birthday_customers(s, d, as_of=AS_OF),
                           sales.birthday_customers_sql(AS_OF)),
    "active_items": (lambda s, d: snapshots.active_items(s, d, as_of=dt.date(2020, 6, 30)),
                     snapshots.active_items_sql(dt.date(2020, 6, 30))),
    "category_path_check": (categories.category_path_check, categories.CATEGORY_PATH_CHECK_SQL),
    "category_subtree_sales": (categories.category_subtree_sales, categories.CATEGORY_SUBTREE_SALES_SQL),
    "table_integrity_report": (quality.table_integrity_report, quality.TABLE_INTEGRITY_REPORT_SQL),
    "listing_flatten": (listings.listing_flatten, listings.LISTING_FLATTEN_SQL),
    "attribute_first_value": (listings.attribute_first_value, listings.ATTRIBUTE_FIRST_VALUE_SQL),
    "search_hits": (api.search_hits, api.SEARCH_HITS_SQL),
    "listing_describe": (exploration.listing_describe, exploration.LISTING_DESCRIBE_SQL),
    "listing_correlation": (exploration.listing_correlation, exploration.LISTING_CORRELATION_SQL),
    "indicator_year_coverage": (indicators.indicator_year_coverage, indicators.INDICATOR_YEAR_COVERAGE_SQL),
    "indicator_percent_change": (indicators.indicator_percent_change, indicators.INDICATOR_PERCENT_CHANGE_SQL),
    "seller_repeat_buyers": (sales.seller_repeat_buyers, sales.SELLER_REPEAT_BUYERS_SQL),
    "category_price_bands": (categories.category_price_bands, categories.CATEGORY_PRICE_BANDS_SQL),
    "indicator_growth_ranking": (indicators.indicator_growth_ranking, indicators.INDICATOR_GROWTH_RANKING_SQL),
    "latest_item_versions_with_ties": (sales.latest_item_versions_with_ties, sales.LATEST_ITEM_VERSIONS_WITH_TIES_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, duck, folder, name):
    job, sql = CASES[name]
    assert same(rows(job(spark, folder).collect()), rows(duck.execute(sql).fetchall()))
