from types import SimpleNamespace

import pytest

from tillwork.session import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    get_shared_dir,
    staged,
)


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub SparkSession with no checkpoint directory set."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(
            make_stub_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_stub_session(master, {}))


def test_staged_dataframe_is_written_to_shared_dir(spark):
    staged_df = staged(spark.range(3))
    assert staged_df.count() == 3
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
