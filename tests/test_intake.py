"""Tests for the output and idempotency of the insert jobs. All customer data is synthetic."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_results_equal, run_sql, collect_rows
from tests.shops import EXTRACTED_AT, write_shop, write_table
from tillwork.operators.constraints import validate_rows
from tillwork.plans import intake, loading, quality, standardize
from tillwork.sources.store import Draft, open_snapshot
from tillwork.sources.tables import (
    BUSINESS_TABLES,
    CUSTOMERS,
    ORDER_ITEMS,
    NEW_CUSTOMERS,
    NEW_ORDER_ITEMS,
    NEW_ORDERS,
    ORDERS,
    PRODUCT_CHANGES,
    PRODUCTS,
    ConstraintError,
)
from tillwork.statements import render_statement

INSERT_CASES = [
    (intake.insert_customers, NEW_CUSTOMERS, CUSTOMERS),
    (intake.insert_orders, NEW_ORDERS, ORDERS),
    (intake.insert_order_items, NEW_ORDER_ITEMS, ORDER_ITEMS),
]


@pytest.mark.parametrize(
    ("job", "feed", "table"), INSERT_CASES, ids=["customers", "orders", "lines"]
)
def test_appends_valid_rows_once_and_quarantines_rejected_rows(
    spark, awkward_extract, store, job, feed, table
):
    outcomes_sql = render_statement(job.__name__)
    for source in (awkward_extract, awkward_extract, store):
        assert_results_equal(
            job(spark, source, store), run_sql(awkward_extract, outcomes_sql)
        )

    snapshot = open_snapshot(spark, store)
    existing_df = open_snapshot(spark, awkward_extract).read(table)
    accepted_sql = f"SELECT * EXCLUDE (intake_id, reject_reason) FROM ({outcomes_sql}) WHERE reject_reason IS NULL"
    accepted = run_sql(awkward_extract, accepted_sql)
    assert existing_df.exceptAll(snapshot.read(table)).isEmpty()
    assert_results_equal(
        snapshot.read(table).exceptAll(existing_df).select(accepted.column_names),
        accepted,
    )
    rejected_sql = f"SELECT DISTINCT m.*, reject_reason FROM {feed.name} m JOIN ({outcomes_sql}) USING (intake_id)"
    quarantined_df = snapshot.read(intake.quarantine_table_name(feed))
    assert_results_equal(
        quarantined_df,
        run_sql(awkward_extract, f"{rejected_sql} WHERE reject_reason IS NOT NULL"),
    )


def test_overlapping_batches_do_not_create_duplicates(spark, tmp_path, store):
    def make_message(intake_id: int, email: str) -> dict:
        return {
            "intake_id": intake_id,
            "sent_at": EXTRACTED_AT,
            "customer_name": "Al Bo",
            "email": email,
            "city": "Xa",
        }

    first_batch = [make_message(1, "a@shop.example"), make_message(2, "b@shop.example")]
    intake.insert_customers(
        spark, write_shop(tmp_path / "extract", {NEW_CUSTOMERS: first_batch}), store
    )
    second_batch = [
        first_batch[1],
        make_message(3, "A@shop.example"),
        make_message(4, "c@shop.example"),
    ]
    write_table(Path(store) / "new_customers.parquet", NEW_CUSTOMERS, second_batch)

    outcomes_df = intake.insert_customers(spark, store, store).select(
        "intake_id", "reject_reason", "customer_id"
    )
    assert collect_rows(outcomes_df) == [
        (1, None, 1),
        (2, None, 2),
        (3, "duplicate_email", None),
        (4, None, 3),
    ]
    assert collect_rows(
        open_snapshot(spark, store).customers.select("customer_id", "city")
    ) == [(1, "Xa"), (2, "Xa"), (3, "Xa")]


def test_deleted_order_id_is_not_reused(spark, tmp_path, store):
    first, second = (
        {"intake_id": intake_id, "sent_at": EXTRACTED_AT} for intake_id in (1, 2)
    )
    intake.insert_orders(
        spark, write_shop(tmp_path / "extract", {NEW_ORDERS: [first]}), store
    )
    assert quality.quarantine_bad_orders(spark, store, store).first().order_id == 1
    write_table(Path(store) / "new_orders.parquet", NEW_ORDERS, [second])
    intake.insert_orders(spark, store, store)
    assert collect_rows(open_snapshot(spark, store).orders.select("order_id")) == [(2,)]


def test_appended_rows_get_defaults_only_for_missing_columns(
    spark, empty_extract, store
):
    Draft(open_snapshot(spark, empty_extract), store).publish()
    priced_df = spark.createDataFrame(
        [("Rake", Decimal("9.5"))], "product_name string, unit_price decimal(3,1)"
    )
    null_stock_df = spark.createDataFrame(
        [("Hoe", None)], "product_name string, stock_quantity int"
    )
    for df in (priced_df, null_stock_df):
        intake.append_rows(df, PRODUCTS, store)
    timestamp = EXTRACTED_AT.replace(tzinfo=None)
    assert collect_rows(open_snapshot(spark, store).products) == [
        (1, "Rake", None, None, Decimal("9.50"), None, None, 0, timestamp),
        (2, "Hoe", None, None, None, None, None, None, timestamp),
    ]


def test_product_upsert_is_idempotent(spark, awkward_extract, store):
    upserted_df = intake.upsert_products(spark, awkward_extract, store)
    rerun_df = intake.upsert_products(
        spark, store, store, now=EXTRACTED_AT.replace(day=2)
    )
    assert rerun_df.where(F.col("action") != "unchanged").isEmpty()
    snapshot = open_snapshot(spark, store)
    assert_results_equal(snapshot.products, upserted_df.drop("action"))
    invalid_sql = "SELECT DISTINCT * FROM product_changes WHERE product_id IS NULL OR product_name IS NULL"
    assert_results_equal(
        snapshot.read(intake.quarantine_table_name(PRODUCT_CHANGES)),
        run_sql(awkward_extract, invalid_sql),
    )


def test_price_history_is_appended_once(spark, awkward_extract, store):
    for source in (awkward_extract, store):
        intake.append_price_history(spark, source, store)
    expected_sql = f"FROM pricing_history UNION ALL SELECT * EXCLUDE (change_id) FROM ({render_statement('append_price_history')})"
    assert_results_equal(
        open_snapshot(spark, store).price_history,
        run_sql(awkward_extract, expected_sql),
    )


def make_price_updates() -> list[dict]:
    """Return price updates, one minute apart, for existing product 1 (priced at 10) and new product 2."""
    prices = [(1, 12), (2, 7), (1, 10), (2, 7), (1, 15), (2, 8)]
    updates = [
        {"product_id": product_id, "product_name": "Rake", "unit_price": Decimal(price)}
        for product_id, price in prices
    ]
    return [
        update | {"change_id": n, "sent_at": EXTRACTED_AT + timedelta(minutes=n)}
        for n, update in enumerate(updates)
    ]


@pytest.mark.parametrize("merged_in_between", [False, True])
def test_incremental_price_history_matches_single_batch(
    spark, tmp_path, store, merged_in_between
):
    product = {"product_id": 1, "product_name": "Rake", "unit_price": Decimal(10)}
    Draft(
        open_snapshot(spark, write_shop(tmp_path / "extract", {PRODUCTS: [product]})),
        store,
    ).publish()
    for count in (2, 3, 6):
        write_table(
            Path(store) / "product_changes.parquet",
            PRODUCT_CHANGES,
            make_price_updates()[:count],
        )
        history_df = intake.append_price_history(spark, store, store)
        if merged_in_between:
            intake.upsert_products(spark, store, store)
    assert collect_rows(
        history_df.select("price_id", "product_id", "old_price", "new_price")
    ) == [
        (1, 1, 10, 12),
        (2, 2, None, 7),
        (3, 1, 12, 10),
        (4, 1, 10, 15),
        (5, 2, 7, 8),
    ]


def test_append_enforces_constraints_per_row_or_atomically(spark, store):
    schema = "customer_name string, email string"
    intake.append_rows(
        spark.createDataFrame([("Al Bo", "a@shop.example")], schema), CUSTOMERS, store
    )
    batch_df = spark.createDataFrame(
        [(None, "b@x"), ("Cy", "A@shop.example"), ("Di", "b@x"), ("Ed", "B@x")], schema
    )
    with pytest.raises(ConstraintError, match="missing_name"):
        intake.append_rows(batch_df, CUSTOMERS, store, all_or_nothing=True)
    assert open_snapshot(spark, store).version == 1

    outcomes_df = intake.append_rows(batch_df, CUSTOMERS, store).select(
        "customer_id", "reject_reason"
    )
    assert collect_rows(outcomes_df) == [
        (2, "missing_name"),
        (3, "duplicate_email"),
        (4, None),
        (5, "duplicate_email"),
    ]
    assert collect_rows(
        open_snapshot(spark, store).customers.select("customer_name")
    ) == [("Al Bo",), ("Di",)]


def test_append_with_explicit_ids_enforces_primary_and_foreign_keys(spark, store):
    def append_orders(*rows) -> set[tuple]:
        orders_df = spark.createDataFrame(
            list(rows), "order_id long, customer_id long, ship_mode string"
        )
        return set(
            collect_rows(
                intake.append_rows(orders_df, ORDERS, store).select(
                    "order_id", "reject_reason"
                )
            )
        )

    assert append_orders((1, None, "a"), (1, None, "a"), (2, 9, "a")) == {
        (1, None),
        (2, "unknown_customer"),
    }
    assert append_orders((1, None, "a"), (3, None, "a"), (3, None, "b")) == {
        (3, "id_taken")
    }
    assert append_orders((1, None, "b"), (None, None, "a")) == {
        (1, "id_taken"),
        (None, "missing_id"),
    }
    snapshot = open_snapshot(spark, store)
    assert (
        snapshot.orders.count(),
        snapshot.read(intake.quarantine_table_name(ORDERS)).count(),
    ) == (1, 5)


def test_validates_rows_with_new_ids_without_shuffle(spark, tmp_path, capsys):
    lines = [
        {"order_item_id": item_id, "order_id": item_id % 2, "quantity": item_id}
        for item_id in range(4)
    ]
    incoming = open_snapshot(
        spark, write_shop(tmp_path / "given", {ORDER_ITEMS: lines})
    )
    existing = open_snapshot(
        spark, write_shop(tmp_path / "stored", {ORDERS: [{"order_id": 1}]})
    )
    validated_df = validate_rows(incoming.lines, ORDER_ITEMS, existing.read)
    assert [row.reject_reason for row in sorted(validated_df.collect())] == [
        "unknown_order",
        None,
    ] * 2
    validated_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert "== Final Plan ==" in final_plan and "ShuffleQueryStage" not in final_plan


def test_insert_with_constraints_is_idempotent_and_leaves_no_violations(
    spark, awkward_extract, store
):
    first_run_df, rerun_df = (
        intake.insert_with_constraints(spark, awkward_extract, store) for _ in range(2)
    )
    assert_results_equal(rerun_df, first_run_df)
    assert loading.constraint_violations(spark, store).isEmpty()
    snapshot = open_snapshot(spark, store)
    for table in BUSINESS_TABLES:
        quarantined_df = snapshot.read(intake.quarantine_table_name(table)).drop(
            "reject_reason"
        )
        assert_results_equal(
            snapshot.read(table).union(quarantined_df),
            run_sql(awkward_extract, f"FROM {table.name}"),
        )


def test_apply_feeds_matches_sequential_jobs_and_is_idempotent(
    spark, awkward_extract, tmp_path, store
):
    sequential_store = str(tmp_path / "stepwise")
    intake.insert_customers(spark, awkward_extract, sequential_store)
    jobs = [
        intake.append_price_history,
        intake.upsert_products,
        intake.insert_orders,
        intake.insert_order_items,
    ]
    _, upserted_df, *_ = (
        job(spark, sequential_store, sequential_store) for job in jobs
    )
    first_run, rerun = (
        intake.apply_feeds(spark, source, store).collect()
        for source in (awkward_extract, store)
    )

    initial = open_snapshot(spark, awkward_extract)
    expected = open_snapshot(spark, sequential_store)
    for (table, (feed, amount_col)), row in zip(
        intake.FEEDS_BY_TABLE.items(), first_run, strict=True
    ):
        assert_results_equal(
            open_snapshot(spark, store).read(table), expected.read(table)
        )
        initial_count = initial.read(table).count()
        final_pdf = expected.read(table).toPandas()
        updated_count = (
            upserted_df.where("action = 'updated'").count() if table is PRODUCTS else 0
        )
        rejected_count = expected.read(intake.quarantine_table_name(feed)).count()
        assert row[:6] == (
            table.name,
            initial_count,
            len(final_pdf) - initial_count,
            updated_count,
            rejected_count,
            len(final_pdf),
        )
        assert row[6:] == (
            final_pdf[table.key].max(),
            amount_col and final_pdf[amount_col].sum(),
        )
    assert {(row.rows_inserted, row.rows_updated) for row in rerun} == {(0, 0)}


def test_replayed_and_late_arriving_updates_do_not_overwrite_newer_changes(
    spark, tmp_path, store
):
    late_arriving, *_, latest = (
        update | {"product_id": 1, "product_name": "rake"}
        for update in make_price_updates()
    )
    intake.apply_feeds(
        spark, write_shop(tmp_path / "extract", {PRODUCT_CHANGES: [latest]}), store
    )
    standardize.standardize_data(spark, store, store)
    write_table(
        Path(store) / "product_changes.parquet",
        PRODUCT_CHANGES,
        [latest, late_arriving],
    )
    intake.apply_feeds(spark, store, store)
    assert collect_rows(
        open_snapshot(spark, store).products.select("product_name", "unit_price")
    ) == [("Rake", 8)]
