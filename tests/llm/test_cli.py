from tests.settings import session_settings
from tillwork.llm import cli
from tillwork.llm.queries import PSEUDONYM_KEY_SETTING, get_pseudonym_key, read_table


def test_job_applies_options_and_writes_output(spark, small_extract, tmp_path):
    options = [
        "--target",
        f"{tmp_path}/shards",
        "--shards",
        "3",
        "--output",
        f"{tmp_path}/places.parquet",
    ]
    cli.main(["shuffled_shards", small_extract, *options])
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    assert (
        read_table(spark, str(tmp_path), "places").count()
        == read_table(spark, small_extract, "documents").count()
    )


def test_default_pseudonym_key_logs_warning(spark, caplog):
    with session_settings(spark, {PSEUDONYM_KEY_SETTING: "made up"}):
        assert get_pseudonym_key(spark) == "made up" and not caplog.text
    assert (
        get_pseudonym_key(spark) != "made up" and PSEUDONYM_KEY_SETTING in caplog.text
    )
