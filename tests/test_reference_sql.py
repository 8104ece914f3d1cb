"""Each job with shipped reference SQL returns exactly what the SQL returns."""

import pytest

from pulseboard.plans import facts, relate, sales, tweets
from pulseboard.plans.reference_sql import sql_texts
from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import data_dir

JOBS = {
    "fact_sales_batch": facts.fact_sales_batch,
    "fact_tweets_batch": facts.fact_tweets_batch,
    "enrich_all_tweets": facts.enrich_all_tweets,
    "customer_gender": facts.customer_gender,
    "parse_order_date": facts.order_dates,
    "parse_tweet_timestamp": facts.tweet_times,
    "sentiment_score": facts.sentiment_by_text,
    "brand_classify": facts.brand_by_text,
    "brand_rule_match": facts.brand_rule_by_text,
    "brand_keyword_fallback": facts.fallback_brand_by_text,
    "sales_rollup_daily": sales.sales_rollup_daily,
    "sales_rollup_by_category": sales.sales_rollup_by_category,
    "sales_rollup_by_state": sales.sales_rollup_by_state,
    "sales_rollup_by_gender": sales.sales_rollup_by_gender,
    "sales_rollup_monthly": sales.sales_rollup_monthly,
    "gender_revenue_by_category": sales.gender_revenue_by_category,
    "order_totals": sales.order_totals,
    "top_customers": sales.top_customers,
    "profit_margin_by_subcategory": sales.profit_margin_by_subcategory,
    "repeated_order_lines": sales.repeated_order_lines,
    "unparsed_order_dates": sales.unparsed_order_dates,
    "unmatched_first_names": sales.unmatched_first_names,
    "complaint_rollup_daily": tweets.complaint_rollup_daily,
    "complaint_rollup_by_brand": tweets.complaint_rollup_by_brand,
    "complaint_rollup_by_category": tweets.complaint_rollup_by_category,
    "brand_complaint_counts": tweets.brand_complaint_counts,
    "brand_scorecard": tweets.brand_scorecard,
    "top_complained_brands_daily": tweets.top_complained_brands_daily,
    "rule_hit_counts": tweets.rule_hit_counts,
    "unmatched_brand_terms": tweets.unmatched_brand_terms,
    "unparsed_tweet_times": tweets.unparsed_tweet_times,
    "tweet_id_conflicts": tweets.tweet_id_conflicts,
    "complaints_vs_revenue": relate.complaints_vs_revenue,
    "complaint_revenue_corr": relate.complaint_revenue_corr,
    "complaint_revenue_lag_corr": relate.complaint_revenue_lag_corr,
    "brand_complaint_revenue_corr": relate.brand_complaint_revenue_corr,
}


def test_every_sql_file_has_a_job():
    assert set(sql_texts()) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(sql_texts()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, scale, name):
    folder = data_dir(scale)
    got_names, got_rows = spark_rows(JOBS[name](spark, folder))
    want_names, want_rows = duckdb_rows(sql_texts()[name], folder)
    assert_same_rows(got_names, got_rows, want_names, want_rows, f"{name} at {scale}")
