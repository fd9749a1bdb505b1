"""Partitioned ordering operators must match standard window functions regardless of partition boundaries."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_results_equal
from tillwork.operators.ordering import (
    with_row_number,
    with_running_totals,
    with_previous,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(
    params=[0, 3, 2000],
    ids=["empty", "fewer rows than slices", "groups that span slices"],
)
def rows(spark, request):
    """Return skewed rows: half in one group and a quarter in the null group. Values include ties and nulls."""
    row_id = F.col("id")
    group = F.when(row_id % 2 == 0, -1).when(row_id % 4 == 1, row_id % 101)
    return spark.range(request.param).select(
        row_id, group.alias("group"), F.nullifzero(row_id % 7).alias("value")
    )


def test_with_row_number_matches_window_row_number(rows):
    order_by = [F.desc("value"), "id"]
    expected_df = rows.withColumns(
        {
            "place": F.row_number().over(Window.orderBy(*order_by)).cast("bigint"),
            "of": F.count("*").over(Window.partitionBy()),
        }
    )
    assert_results_equal(
        with_row_number(rows, order_by, "place", out_of="of"), expected_df
    )


@pytest.mark.parametrize("within", [[], ["group"]])
def test_with_running_totals_matches_window_sum(rows, within):
    window = Window.partitionBy(*within).orderBy(F.desc("value"), "id")
    totals = {"rank": F.lit(1), "so_far": F.col("value")}
    expected_df = rows.withColumns(
        {
            name: F.zeroifnull(F.sum(value).over(window))
            for name, value in totals.items()
        }
    )
    assert_results_equal(
        with_running_totals(rows, [F.desc("value"), "id"], totals, within), expected_df
    )


def test_with_previous_matches_window_lag(rows):
    expected_df = rows.withColumn(
        "previous",
        F.lag(F.struct("value")).over(Window.partitionBy("group").orderBy("id")),
    )
    assert_results_equal(
        with_previous(rows, ["id"], ["value"], within=["group"]), expected_df
    )
