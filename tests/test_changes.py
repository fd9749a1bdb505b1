"""Tests for auditing changes between store versions. The customer data is synthetic."""

from decimal import Decimal

import pytest

from tests.comparing import assert_results_equal, collect_rows
from tests.shops import days_ago, write_shop
from tillwork.plans import changes, cleanup, loading, nightly, standardize
from tillwork.sources import store as stores
from tillwork.sources.store import MissingVersionError, open_snapshot
from tillwork.sources.tables import CUSTOMERS, ORDERS

DELETE_CHANGE = ("shop_orders", 2, "deleted", None, None, None)
NAME_UPDATE_CHANGE = (
    "shop_customers",
    1,
    "updated",
    "customer_name",
    "made up",
    "Made Up",
)


@pytest.fixture(scope="module")
def maintained(spark, tmp_path_factory) -> str:
    """Create a store with three versions: initial load, orders deduplicated, and customer name standardized."""
    base_dir = tmp_path_factory.mktemp("maintained")
    order = {"customer_id": 1, "order_date": days_ago(1), "total_amount": Decimal(5)}
    rows_by_table = {
        CUSTOMERS: [{"customer_id": 1, "customer_name": "made up"}],
        ORDERS: [order | {"order_id": order_id} for order_id in (1, 2)],
    }
    store = str(base_dir / "store")
    loading.load_store(spark, write_shop(base_dir / "extract", rows_by_table), store)
    cleanup.cleanup_orders(spark, store, store)
    standardize.standardize_data(spark, store, store)
    return store


@pytest.mark.parametrize(
    ("versions", "expected"),
    [
        ({}, [NAME_UPDATE_CHANGE]),
        ({"until": 2}, [DELETE_CHANGE]),
        ({"since": 1}, [NAME_UPDATE_CHANGE, DELETE_CHANGE]),
        ({"since": 3}, []),
    ],
)
def test_any_two_versions_can_be_compared(spark, maintained, versions, expected):
    assert (
        collect_rows(changes.version_changes(spark, maintained, **versions)) == expected
    )


def test_first_version_reports_all_rows_as_inserted(spark, maintained):
    assert (
        collect_rows(
            changes.version_changes(spark, maintained, until=1).select("change")
        )
        == [("inserted",)] * 3
    )


@pytest.mark.parametrize("versions", [{"until": 0}, {"until": 4}, {"since": -1}])
def test_missing_version_raises(spark, maintained, versions):
    with pytest.raises(MissingVersionError):
        changes.version_changes(spark, maintained, **versions)


def test_unchanged_tables_are_not_read(spark, maintained):
    input_files = changes.version_changes(spark, maintained, until=2).inputFiles()
    assert input_files and not [path for path in input_files if CUSTOMERS.name in path]


def test_nightly_preview_matches_actual_run_without_publishing(
    spark, awkward_extract, store, monkeypatch
):
    loading.load_store(spark, awkward_extract, store)
    publish_events = []
    monkeypatch.setattr(stores, "followers", [publish_events.append])
    preview = changes.nightly_preview(spark, store)
    assert open_snapshot(spark, store).version == 1 and not publish_events
    nightly.nightly_maintenance(spark, store, store)
    assert_results_equal(changes.version_changes(spark, store), preview)
