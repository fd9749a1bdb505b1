import time
from datetime import timedelta

from tests.comparing import assert_results_equal, run_named_query
from tests.shops import EXTRACTED_AT
from tillwork.plans import cleanup, loading, quality, reports
from tillwork.plans.views import LiveViews
from tillwork.sources import store as stores
from tillwork.sources.store import Draft, open_snapshot


def test_views_are_queryable_with_sql(spark, small_extract):
    query_names_by_view = {
        name: name
        for name in (
            "customer_revenue_summary",
            "latest_quality_report",
            "quality_trends",
        )
    }
    with loading.register_views(spark, small_extract) as views:
        assert "shop_orders" in views.names
        for view, name in (
            query_names_by_view | {"stale_pricing": "detect_stale_pricing"}
        ).items():
            assert_results_equal(
                spark.sql(f"SELECT * FROM {view}"), run_named_query(small_extract, name)
            )


def test_views_refresh_on_publish_and_set_time(spark, small_extract, store):
    tomorrow = EXTRACTED_AT + timedelta(days=1)
    with loading.register_views(spark, store) as views:
        assert spark.table("customer_revenue_summary").isEmpty()
        cleanup.cleanup_orders(spark, small_extract, store)
        assert_results_equal(
            spark.table("customer_revenue_summary"),
            reports.customer_revenue_summary(spark, store),
        )
        quality.run_quality_checks(spark, store, store)
        assert_results_equal(
            spark.table("latest_quality_report"),
            quality.latest_quality_report(spark, store),
        )

        views.set_time(tomorrow)
        quality.quality_trends(spark, small_extract)
        assert_results_equal(
            spark.table("quality_trends"),
            quality.quality_trends(spark, store, tomorrow.date()),
        )


def test_views_poll_for_versions_published_by_other_applications(
    spark, small_extract, store, monkeypatch
):
    with LiveViews(spark, store, poll_seconds=0.1):
        monkeypatch.setattr(stores, "followers", [])
        Draft(open_snapshot(spark, small_extract), store).publish()
        deadline = time.monotonic() + 60
        while spark.table("customer_revenue_summary").isEmpty():
            assert time.monotonic() < deadline


def test_views_evaluate_current_date_at_query_time_by_default(
    spark, small_extract, in_the_present, capsys
):
    with loading.register_views(spark, small_extract):
        assert spark.table("quality_trends").isEmpty()
        spark.table("quality_trends").explain("extended")
    assert "current_timestamp()" in capsys.readouterr().out
