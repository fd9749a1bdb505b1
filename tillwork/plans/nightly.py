"""Nightly maintenance pipeline: five sequential stages, each checkpointed, published atomically."""

import logging
import uuid
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwork import clock
from tillwork.clock import as_utc
from tillwork.operators.cleanup import DEAD_ORDER_DAYS
from tillwork.plans import cleanup, discounts, pricing, quality, standardize
from tillwork.sources.files import Folder
from tillwork.sources.layout import DEFAULT_LAYOUT
from tillwork.sources.store import Draft, open_snapshot, publishing
from tillwork.sources.tables import (
    BUSINESS_TABLES,
    DISCOUNT_REQUESTS,
    ORDERS,
    STORED_TABLES,
)

logger = logging.getLogger(__name__)

COMPLETED_STAGES = "nightly_stages"


def nightly_maintenance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
    days_threshold: int = DEAD_ORDER_DAYS,
) -> DataFrame:
    """Run cleanup, standardization, discounts, stale price detection and quality checks; return the published orders.

    Each stage reads the previous stage's tables and adds its own summary, receipts or report. To resume an
    interrupted run from the first incomplete stage, call again with the same ``now`` and ``days_threshold``.
    No changes are visible to readers of the target until the last stage completes.
    """
    now = now or clock.now()
    settings = f"{as_utc(now)} {days_threshold}"
    with publishing(
        "nightly_maintenance", spark, source, target, BUSINESS_TABLES
    ) as draft:
        # Standardization rewrites all orders anyway, so defer sorting from cleanup to that stage.
        layout = draft.files_of(ORDERS).layout
        stages = {
            "cleanup_orders": partial(
                cleanup.clean,
                now=now,
                days_threshold=days_threshold,
                order_layout=DEFAULT_LAYOUT,
            ),
            "standardize_data": partial(
                standardize.standardize_tables, now=now, order_layout=layout
            ),
            "apply_discounts": _discount_requested_orders,
            "detect_stale_pricing": partial(pricing.report_stale_prices, now=now),
            "run_quality_checks": partial(quality.check_everything, now=now),
        }
        if draft.start_run("nightly_maintenance", settings):
            run_stages(draft, stages, settings)
    return draft.orders


def run_stages(
    draft: Draft, stages: Mapping[str, Callable[[Draft], None]], settings: str
) -> None:
    """Run the stages on the transaction in order, saving each result as a version of a checkpoint store.

    The checkpoint path is derived from the settings and input file fingerprints. A retry therefore resumes
    from the previous attempt, unless the input has changed and made that checkpoint stale.
    """
    input_fingerprints = [
        Folder(draft.spark, folder).fingerprint()
        for table in (*STORED_TABLES, DISCOUNT_REQUESTS)
        if draft.has(table)
        for folder in draft.files_of(table).folders
    ]
    checkpoint_path = f"{draft.location}/runs/{uuid.uuid5(uuid.NAMESPACE_URL, f'{settings} {input_fingerprints}').hex}"
    checkpoint = open_snapshot(draft.spark, checkpoint_path)
    completed_stages = list(checkpoint.notes.get(COMPLETED_STAGES, []))
    for name, stage in stages.items():
        if name not in completed_stages:
            logger.info(
                "Starting stage %s, with %d of %d finished",
                name,
                len(completed_stages),
                len(stages),
            )
            stage_draft = Draft(
                checkpoint if completed_stages else draft, checkpoint_path
            )
            stage(stage_draft)
            completed_stages.append(name)
            stage_draft.notes[COMPLETED_STAGES] = completed_stages
            checkpoint = stage_draft.publish()
    draft.files, draft.notes = checkpoint.files, checkpoint.notes


def _discount_requested_orders(draft: Draft) -> None:
    """Process discount requests, or skip the stage if the feed was not delivered."""
    if draft.has(DISCOUNT_REQUESTS):
        discounts.process_discount_requests(draft)
