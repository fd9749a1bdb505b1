"""Inventory planning tests with hand-calculated expected values."""

from decimal import Decimal

import pytest

from tests.comparing import run_sql, collect_rows
from tests.shops import days_ago, write_shop
from tillwork.operators.inventory import ReorderPolicy
from tillwork.plans import inventory
from tillwork.sources.store import open_snapshot
from tillwork.sources.tables import ORDER_ITEMS, ORDERS, PRODUCTS


def write_inventory_shop(
    path, products: list[dict], sales: list[tuple[str, int | None, int, int]]
) -> str:
    """Write a test extract with one order per (status, age in days, product ID, quantity) tuple, at $10 per unit."""
    tables = {
        PRODUCTS: [
            {"product_id": n, "product_name": "Rake"} | overrides
            for n, overrides in enumerate(products)
        ]
    }
    tables[ORDERS], tables[ORDER_ITEMS] = [], []
    for order_id, (status, age, product_id, quantity) in enumerate(sales):
        tables[ORDERS].append(
            {"order_id": order_id, "order_status": status, "order_date": days_ago(age)}
        )
        line = {
            "order_item_id": order_id,
            "order_id": order_id,
            "product_id": product_id,
            "quantity": quantity,
        }
        tables[ORDER_ITEMS].append(line | {"line_total": Decimal(10 * quantity)})
    return write_shop(path, tables)


def test_allocates_stock_to_oldest_pending_orders_first(spark, tmp_path):
    orders = [
        ("Pending", None, 0, 1),
        ("Pending", 1, 0, 4),
        ("Pending", 5, 0, 3),
        ("Delivered", 9, 0, 5),
    ]
    source = write_inventory_shop(
        tmp_path,
        [{"stock_quantity": 5}],
        [*orders, ("Pending", 9, 0, -2), ("Pending", 9, 77, 1)],
    )
    allocations_df = inventory.allocate_stock(spark, source).select(
        "order_id", "units_allocated", "readiness"
    )
    assert collect_rows(allocations_df) == [
        (0, 0, "waiting"),
        (1, 2, "partial"),
        (2, 3, "ready"),
        (5, 0, "waiting"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_allocated_units_equal_minimum_of_demand_and_stock(
    spark, awkward_extract, store
):
    inventory.allocate_stock(spark, awkward_extract, store)
    reconciliation_sql = """
        SELECT DISTINCT sum(units_allocated) = least(sum(quantity), greatest(max(stock_quantity), 0))
        FROM allocations LEFT JOIN shop_products USING (product_id) GROUP BY product_id
    """
    allocations_df = open_snapshot(spark, store).read(inventory.ALLOCATIONS_TABLE)
    assert collect_rows(
        run_sql(awkward_extract, reconciliation_sql, allocations=allocations_df)
    ) == [(True,)]


def test_only_variable_demand_requires_safety_stock(spark, tmp_path):
    """Both products sell 90 units in 90 days. The second sells them all on one day, giving a daily variance of 90."""
    steady_sales = [("Delivered", age, 0, 1) for age in range(92)]
    spike_sales = [("Delivered", 40, 1, 90)]
    source = write_inventory_shop(
        tmp_path, [{"stock_quantity": 13}] * 2, steady_sales + spike_sales
    )
    assert collect_rows(inventory.reorder_list(spark, source).drop("supplier")) == [
        (0, 90, 13, 0, 14, 31, 0),
        (1, 90, 13, 59, 73, 90, 0),
    ]


def test_reorder_list_includes_old_backlog_and_flagged_bulk_lines(spark, tmp_path):
    weekly_bulk_sales = [("Delivered", age, 1, 120) for age in range(7, 90, 7)]
    sales = [
        ("Pending", 200, 0, 5),
        ("Pending", 0, 1, 120),
        ("Pending", 3, 2, 5),
        *weekly_bulk_sales,
    ]
    source = write_inventory_shop(
        tmp_path,
        [{"stock_quantity": 2}, {"stock_quantity": 10}, {"stock_quantity": None}],
        sales,
    )
    backlog, bulk = (
        inventory.reorder_list(spark, source).orderBy("product_id").collect()
    )
    assert (backlog.units_to_order, backlog.doubtful_units) == (3, 0)
    assert (bulk.recent_units, bulk.free_units, bulk.doubtful_units) == (
        1440,
        -110,
        1560,
    )
    assert bulk.units_to_order == 110 + 224 + bulk.safety_stock + 480


@pytest.mark.parametrize(
    "terms", [{"service_level": 95}, {"lead_days": 0}, {"history_days": 1}]
)
def test_reorder_policy_rejects_invalid_parameters(terms):
    with pytest.raises(ValueError, match="must be"):
        ReorderPolicy(**terms)


def test_null_product_cost_does_not_inflate_supplier_margin(spark, tmp_path):
    products = [
        {"supplier": "Acme", "cost": Decimal(6), "stock_quantity": 0},
        {"supplier": "\tAcme "},
    ]
    sales = [
        ("Delivered", 1, 0, 2),
        ("Delivered", 1, 0, 3),
        ("Refunded", 1, 0, 9),
        ("Delivered", 1, 1, 5),
    ]
    source = write_inventory_shop(tmp_path, products, [*sales, ("Cancelled", 1, 0, 9)])
    assert collect_rows(inventory.supplier_scorecard(spark, source)) == [
        ("Acme", 2, 1, 0, 100, 40, 25)
    ]
