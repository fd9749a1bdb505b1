"""Tests for the physical plan properties that jobs need in order to scale."""

import re
from unittest.mock import Mock

import pytest

from tillwork.learning import demand
from tillwork.operators import ordering
from tillwork.plans import (
    analysis,
    changes,
    cleanup,
    discounts,
    inventory,
    loading,
    predictions,
    pricing,
    quality,
    reports,
    standardize,
)
from tillwork.sources import store as stores

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(spark, small_extract, capsys):
    def explain(job, source=small_extract, **options) -> str:
        job(spark, source, **options).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_written(monkeypatch, capsys):
    """Spy on a module's DataFrame writer function. Calling the result returns the plans of the DataFrames written."""

    def spy_on_writer(module, name: str):
        monkeypatch.setattr(module, name, writer := Mock(wraps=getattr(module, name)))

        def explain() -> str:
            for call in writer.call_args_list:
                call.args[0].explain("formatted")
            return capsys.readouterr().out

        return explain

    return spy_on_writer


@pytest.fixture(scope="module")
def loaded(spark, small_extract, tmp_path_factory) -> str:
    store = str(tmp_path_factory.mktemp("loaded") / "store")
    loading.load_store(spark, small_extract, store)
    return store


@pytest.mark.parametrize(
    "job",
    [
        reports.customer_revenue_summary,
        reports.top_percent_customers,
        reports.slow_moving_products,
        analysis.overdue_customers,
        analysis.revenue_cube,
        changes.nightly_preview,
        cleanup.cleanup_preview,
        cleanup.dedupe_orders,
        discounts.quote_discounts,
        inventory.reorder_list,
        loading.constraint_violations,
        pricing.line_price_audit,
        pricing.line_total_audit,
        pricing.price_change_impact,
        standardize.reconcile_order_totals,
    ],
    ids=lambda job: job.__name__,
)
def test_large_results_avoid_single_partition_broadcast_cross_join_and_python_udf(
    plan_of, job
):
    assert not re.findall(
        "SinglePartition|Broadcast|CartesianProduct|EvalPython", plan_of(job)
    )


def test_report_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(reports.discount_effectiveness)
    assert "EqualTo(order_status,Delivered)" in re.search("PushedFilters: .*", plan)[0]
    assert re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1]) == [
        "order_status",
        "total_amount",
        "discount_percent",
    ]


def test_standardizing_text_needs_no_shuffle(plan_of):
    assert "Exchange" not in plan_of(standardize.standardize_customers) + plan_of(
        standardize.standardize_products
    )


@pytest.mark.parametrize(
    ("checks", "scans"),
    [
        (["Missing Data", "Data Consistency"], 3),
        (["Orders Missing Items", "Orphaned Order Items"], 2),
    ],
    ids=["row rules", "both ends of a foreign key"],
)
def test_checks_share_one_scan_per_table(plan_of, checks, scans):
    assert plan_of(quality.evaluate_checks, checks=checks).count("ReadSchema") == scans


def test_full_check_suite_scans_order_items_twice(plan_of):
    assert (
        len(
            re.findall("Location: .*shop_order_items", plan_of(quality.evaluate_checks))
        )
        == 2
    )


def test_multiple_distinct_counts_avoid_expand(plan_of):
    assert "Expand" not in plan_of(reports.category_performance)


@pytest.mark.parametrize(
    "job",
    [analysis.loyalty_tier_review, analysis.price_volume_mix, analysis.revenue_bridge],
)
def test_date_bounded_job_prunes_month_partitions(plan_of, plans_written, loaded, job):
    get_materialized_plans = plans_written(ordering, "materialize")
    assert re.search(
        r"PartitionFilters: .*order_month#\d+ <= 2024-07",
        plan_of(job, loaded) + get_materialized_plans(),
    )


def test_single_order_discount_pushes_down_customer_filter(
    spark, loaded, plans_written
):
    order = stores.open_snapshot(spark, loaded).orders.dropna().first()
    get_write_plans = plans_written(stores, "write_clustered")
    discounts.apply_discounts(spark, loaded, order_ids=order.order_id)
    plans = get_write_plans()
    assert (
        "FullOuter" not in plans
        and plans.count(f"EqualTo(customer_id,{order.customer_id})") >= 2
    )


def test_single_month_fact_rewrite_prunes_order_partitions(
    spark, loaded, store, plans_written
):
    loading.write_order_line_facts(spark, loaded, store)
    get_write_plans = plans_written(stores, "write_clustered")
    loading.write_order_line_facts(spark, loaded, store, months=["2024-03"])
    scans = [
        scan
        for scan in get_write_plans().split("\n\n")
        if re.search("ReadSchema: .*order_date", scan)
    ]
    assert scans and all(
        re.search("PartitionFilters: .*= 2024-03", scan) for scan in scans
    )


def test_forecast_pushes_down_date_filter(spark, small_extract, plans_written):
    get_materialized_plans = plans_written(demand, "materialize")
    predictions.forecast_product_demand(spark, small_extract)
    assert "LessThanOrEqual(order_date,2024-06-30)" in get_materialized_plans()
