from collections import Counter

from tests.comparing import assert_results_equal, collect_rows
from tests.shops import write_shop
from tillwork.operators.labels import LABEL_COLUMNS
from tillwork.plans.standardize import normalize_labels
from tillwork.sources.store import open_snapshot
from tillwork.sources.tables import ORDERS


def test_prefers_declared_spelling_and_falls_back_to_most_frequent(
    spark, tmp_path, store
):
    labels = [
        ("delivered", "Van "),
        ("delivered", "Van "),
        (" DELIVERED", "van"),
        ("on hold", " "),
        (None, None),
    ]
    orders = [
        {"order_id": order_id, "order_status": status, "ship_mode": mode}
        for order_id, (status, mode) in enumerate(labels)
    ]
    normalize_labels(spark, write_shop(tmp_path / "extract", {ORDERS: orders}), store)
    label_counts = Counter(
        collect_rows(
            open_snapshot(spark, store).orders.select("order_status", "ship_mode")
        )
    )
    assert label_counts == {
        ("Delivered", "Van"): 3,
        ("on hold", " "): 1,
        (None, None): 1,
    }


def test_normalization_is_idempotent_and_changes_only_label_columns(
    spark, awkward_extract, store
):
    assert not normalize_labels(spark, awkward_extract, store).isEmpty()
    assert normalize_labels(spark, store, store).isEmpty()
    before = open_snapshot(spark, awkward_extract)
    after = open_snapshot(spark, store)
    for table, columns in LABEL_COLUMNS.items():
        assert_results_equal(
            after.read(table).drop(*columns), before.read(table).drop(*columns)
        )
