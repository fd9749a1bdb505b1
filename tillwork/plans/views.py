"""Auto-refreshing SQL views that track a store's latest version and the current date."""

import logging
import threading
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import clock
from tillwork.functions.dates import timestamp_literal, utc_date
from tillwork.operators import customers, pricing
from tillwork.quality import log
from tillwork.sources.store import Snapshot, followers, open_snapshot
from tillwork.sources.tables import CUSTOMERS, ORDERS, PRICE_HISTORY, PRODUCTS

logger = logging.getLogger(__name__)

POLL_INTERVAL_SECONDS = 10

_lock = threading.RLock()
_open_views: dict[SparkSession, "LiveViews"] = {}


class LiveViews:
    """Expose a store's tables and the four standard views as auto-refreshing temp views in one Spark session.

    Each view reads a consistent snapshot. Commits from this application are visible as soon as the job returns,
    and commits from other applications within ``poll_seconds``. The current date is evaluated in UTC at query time,
    unless the caller has fixed the time. A session tracks one store, so a new instance closes the previous one.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        now: datetime | None = None,
        poll_seconds: float = POLL_INTERVAL_SECONDS,
    ):
        self.names: set[str] = set()
        self._shop = open_snapshot(spark, store)
        self._now = now
        self._closed = threading.Event()
        with _lock:
            if previous_views := _open_views.get(spark):
                previous_views.close()
            self._register(list(self._shop.files))
            _open_views[spark] = self
            followers.append(self._follow)
        threading.Thread(target=self._poll, args=[poll_seconds], daemon=True).start()

    def set_time(self, now: datetime | None) -> None:
        """Pin the views' current time to ``now``, or pass None to revert to query time."""
        with _lock:
            self._now = now
            self._register(tables=[])

    def close(self) -> None:
        """Stop refreshing the views. They remain registered at their current version."""
        with _lock:
            if not self._closed.is_set():
                self._closed.set()
                followers.remove(self._follow)
                del _open_views[self._shop.spark]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def _poll(self, interval_seconds: float) -> None:
        while not self._closed.wait(interval_seconds):
            self._follow(self._shop.location)

    def _follow(self, location: str) -> None:
        """Refresh the views to the store's latest version. Errors are logged so they don't fail the publishing job."""
        with _lock:
            previous_snapshot = self._shop
            if location != previous_snapshot.location or self._closed.is_set():
                return
            try:
                self._shop = open_snapshot(previous_snapshot.spark, location)
                if self._shop.version != previous_snapshot.version:
                    self._register(
                        [
                            name
                            for name, files in self._shop.files.items()
                            if files != previous_snapshot.files.get(name)
                        ]
                    )
            except Exception:
                self._shop = previous_snapshot
                logger.exception(
                    "The views stay on version %d of %s until the next try",
                    previous_snapshot.version,
                    location,
                )

    def _register(self, tables: list[str]) -> None:
        fixed_time = self._now or clock.get_fixed_time()
        today = utc_date(
            timestamp_literal(fixed_time) if fixed_time else F.current_timestamp()
        )
        views = {name: self._shop.read(name) for name in tables} | build_standard_views(
            self._shop, today
        )
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        self.names.update(views)


def build_standard_views(snapshot: Snapshot, today: Column) -> dict[str, DataFrame]:
    """Build the four standard views from a snapshot. Missing tables are treated as empty."""
    accounts, orders, products, price_history = map(
        snapshot.read_or_empty, (CUSTOMERS, ORDERS, PRODUCTS, PRICE_HISTORY)
    )
    return {
        "customer_revenue_summary": customers.revenue_summary(
            customers.customer_activity(accounts, orders, today)
        ),
        "stale_pricing": pricing.find_stale_prices(products, price_history, today),
        "latest_quality_report": log.build_latest_report(snapshot.quality_log, today),
        "quality_trends": log.compute_failure_trends(snapshot.quality_log, today),
    }


def register_result_view(df: DataFrame, name: str) -> None:
    """Register a job's result as a temp view, unless `LiveViews` already manages a view with that name."""
    with _lock:
        live_views = _open_views.get(df.sparkSession)
        if live_views is None or name not in live_views.names:
            df.createOrReplaceTempView(name)
