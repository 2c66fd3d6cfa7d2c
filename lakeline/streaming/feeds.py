"""Keep several topic feeds ingesting side by side, each into its own streaming table.

Every feed is a query of its own, so one that cannot read its topic is reported, tried again
later, and stops no other.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lakeline.streaming.table import StreamingTable

log = logging.getLogger(__name__)

REPORT = "feed string, rule string, status string, passed bigint, failed bigint"


@dataclass
class Feed:
    """``records`` opens the parsed stream; it is called again whenever the feed must restart."""

    name: str
    table: StreamingTable
    records: Callable[[], DataFrame]
    query: object = field(default=None, repr=False)
    failed: bool = False


class FeedGroup:
    """Feeds that start, report and stop together.

    Spark keeps each feed's progress with its table.  Stopping or losing the process at any time
    neither loses nor repeats records: the next start goes on after the last stored batch.
    """

    def __init__(self, spark: SparkSession, feeds: Sequence[Feed]):
        self.spark = spark
        self.feeds = list(feeds)

    def start(self, processing_time: str = "1 minute") -> None:
        """Start every feed that is not running, one micro-batch per ``processing_time``."""
        self._start({"processingTime": processing_time})

    def _start(self, trigger: dict) -> None:
        for feed in self.feeds:
            if feed.query is None or feed.failed:
                try:
                    feed.query, feed.failed = feed.table.begin(feed.records(), trigger), False
                except Exception as error:
                    self._report_failure(feed, error)

    def _report_failure(self, feed: Feed, error: Exception) -> None:
        feed.failed = True
        # Messages of a broker client may repeat its login, so only the kind of error is logged.
        log.error("feed %s cannot read its topic: %s", feed.name, type(error).__name__)

    def check(self) -> None:
        """Note which feeds have failed since the last check."""
        for feed in self.feeds:
            error = feed.query.exception() if feed.query is not None and not feed.failed else None
            if error is not None:
                self._report_failure(feed, error)

    def run_available(self) -> None:
        """Take everything that is available now, all feeds at once, and end."""
        self._start({"availableNow": True})
        for feed in self.feeds:
            if not feed.failed:
                try:
                    feed.query.awaitTermination()
                    feed.table.refresh_partitions(self.spark)
                except Exception as error:
                    self._report_failure(feed, error)

    def follow(self, stop: threading.Event, processing_time: str = "1 minute", check_seconds: float = 60) -> None:
        """Ingest until ``stop`` is set; failed feeds start again and counts follow the records."""
        while True:
            self.check()
            self.start(processing_time)
            self.report()
            if stop.wait(check_seconds):
                break
        self.stop()

    def catch_up(self) -> None:
        """Wait until all records that have arrived are stored."""
        for feed in self.feeds:
            if not feed.failed:
                try:
                    feed.query.processAllAvailable()
                except Exception as error:
                    self._report_failure(feed, error)

    def stop(self) -> None:
        """End all feeds.  A batch that is under way is given up; the next start takes it again."""
        self.check()
        for feed in self.feeds:
            if feed.query is not None:
                feed.query.stop()
            if not feed.failed:
                feed.table.refresh_partitions(self.spark)

    def report(self) -> DataFrame:
        """Per feed and expectation, how many stored records passed and failed.

        Reads only what was stored since the last report.  A feed that cannot read its topic has
        the status ``error`` and no counts.
        """
        self.check()
        rows = []
        for feed in self.feeds:
            counts = {} if feed.failed else feed.table.count_new_rows(self.spark)
            for rule in feed.table.expectations:
                status = "error" if feed.failed else "ok"
                rows.append((feed.name, rule.name, status, *counts.get(rule.name, (None, None))))
        return self.spark.createDataFrame(rows, REPORT)
