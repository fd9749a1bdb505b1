import csv
import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from tillwork import cli
from tillwork.plans import cleanup
from tillwork.sources.store import open_snapshot
from tillwork.streaming.runner import Pace


def test_options_are_parsed_into_job_arguments():
    arguments = [
        "cleanup_orders",
        "in",
        "--target",
        "out",
        "--now",
        "2024-07-01T12:00Z",
        "--days-threshold",
        "30",
    ]
    options = {
        "source": "in",
        "target": "out",
        "now": datetime(2024, 7, 1, 12, tzinfo=UTC),
        "days_threshold": 30,
    }
    assert cli.parse(arguments) == cli.Request(cleanup.cleanup_orders, options)
    assert cli.parse(["stream_dedupe_orders", "in", "--every", "1 minute"]).options[
        "pace"
    ] == Pace(every="1 minute")
    request = cli.parse(
        ["write_order_line_facts", "in", "--months", "2024-06", "undated"]
    )
    assert request.options["months"] == ["2024-06", None]


def test_run_timestamp_defaults_to_current_time(spark, empty_extract, in_the_present):
    request = cli.parse(["quality_run_summary", empty_extract])
    (completed_at,) = (
        request.job(spark, **request.options).toArrow()["completed_at"].to_pylist()
    )
    assert abs(datetime.now(UTC) - completed_at) < timedelta(minutes=1)


@pytest.mark.parametrize("arguments", [[], ["predict_customer_value"]])
def test_help_is_printed(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.parse([*arguments, "--help"])
    assert "delivered revenue" in capsys.readouterr().out


def test_job_runs_and_prints_result(spark, small_extract, store, capsys):
    cli.main(
        [
            "detect_stale_pricing",
            small_extract,
            "--target",
            store,
            "--now",
            "2024-07-01T12:00Z",
            "--show",
            "1",
        ]
    )
    assert capsys.readouterr().out.count("Critical - Review immediately") == 1
    assert open_snapshot(spark, store).has("stale_pricing")


def test_all_jobs_are_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == set(
        cli.discover_jobs()
    )


def test_missing_table_exits_with_clear_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="has no table shop_customers"):
        cli.main(["top_customers", str(tmp_path)])


def test_output_option_writes_csv(spark, small_extract, tmp_path):
    cli.main(["executive_summary", small_extract, "--output", str(tmp_path / "report")])
    (csv_path,) = (tmp_path / "report").glob("*.csv")
    report = {
        row["report_section"]: row["value"]
        for row in csv.DictReader(csv_path.read_text().splitlines())
    }
    assert len(report) == 8 and re.fullmatch(
        r"\$\d+,\d{3}\.\d\d", report["Total Revenue"]
    )
