from decimal import ROUND_HALF_UP, Decimal
from itertools import count

import pytest

from tests.comparing import run_sql, collect_rows
from tests.shops import write_shop
from tillwork.plans import analysis
from tillwork.sources.tables import ORDERS


def reference_iterative_outliers(source: str) -> list[tuple]:
    remaining = run_sql(
        source, "FROM shop_orders WHERE total_amount IS NOT NULL"
    ).to_pylist()
    outliers = []
    for iteration in count(1):
        mean = Decimal(sum(order["total_amount"] for order in remaining)) / max(
            len(remaining), 1
        )
        threshold = 10 * mean.quantize(Decimal("0.01"), ROUND_HALF_UP)
        flagged = [
            order
            for order in remaining
            if order["total_amount"] > threshold
            and order["order_status"] not in (None, "Cancelled", "Refunded")
        ]
        if not flagged:
            return sorted(outliers)
        for order in flagged:
            outliers.append(
                (
                    order["order_id"],
                    order["customer_id"],
                    order["total_amount"],
                    iteration,
                    threshold,
                )
            )
        remaining = [order for order in remaining if order not in flagged]


def test_iterative_outliers_match_reference_on_extract(spark, extract):
    expected = reference_iterative_outliers(extract)
    assert max(row[3] for row in expected) > 1
    assert (
        sorted(collect_rows(analysis.peel_order_outliers(spark, extract))) == expected
    )


@pytest.mark.parametrize(
    "orders",
    [
        [],
        [("Delivered", None), ("Delivered", 5)],
        [("Pending", 1)] * 60
        + [("Failed", 30**power) for power in range(1, 5)]
        + [("Refunded", 40), (None, 40)],
        [("Delivered", -1)] * 30 + [("Delivered", 2), ("Delivered", -900)],
    ],
    ids=["no orders", "no outliers", "each hides the next", "negative mean"],
)
def test_iterative_outliers_match_reference_on_edge_cases(spark, tmp_path, orders):
    rows = [
        {
            "order_id": order_id,
            "order_status": status,
            "total_amount": amount and Decimal(amount),
        }
        for order_id, (status, amount) in enumerate(orders)
    ]
    source = write_shop(tmp_path, {ORDERS: rows})
    assert sorted(
        collect_rows(analysis.peel_order_outliers(spark, source))
    ) == reference_iterative_outliers(source)
