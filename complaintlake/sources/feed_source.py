"""Fetching the complaint feed as a Spark data source: one request per day, on the executors.

``spark.read.format("complaint_feed")`` yields one row per requested day
with the raw response body. Days are spread over at most
``max_concurrent_requests`` input partitions, so the public API is never hit
by more requests at once than that. Two transports exist:

* ``http``: GET ``url`` with the day as both bounds of the received-date
  filter. Connection errors are retried up to 4 attempts, waiting 10, 20 and
  30 seconds; status 429, 500, 502, 503 and 504 are retried 3 times; any
  other failure raises, so a failed day fails the load instead of looking
  empty.
* ``files``: reads ``<path>/<yyyy-MM-dd>.json``, one saved body per day (for
  replays and tests).

``unwrap_bodies`` turns bodies into feed lines: each body must be a JSON
array (malformed or empty bodies raise), and each element becomes one line
whose payload is the element's JSON text, ready for ``feed.normalize_records``.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from complaintlake.sources.feed import parsed_json

BODY_SCHEMA = "fetch_day date, fetched_at timestamp_ntz, body string, attempts int"
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})
CONNECTION_WAITS = (10, 20, 30)
STATUS_WAITS = (0, 4, 8)
REQUEST_TIMEOUT = 120
CONNECTION_ERRORS = (urllib.error.URLError, http.client.IncompleteRead, ConnectionError, TimeoutError)
# Bits of a line id that hold the hit's position in its day's body.
POSITION_BITS = 40


def day_request(url: str, day: dt.date) -> str:
    """The request URL for one day: both received-date bounds are that day."""
    query = urllib.parse.urlencode(
        {"date_received_min": day.isoformat(), "date_received_max": day.isoformat(), "format": "json"}
    )
    return f"{url}{'&' if '?' in url else '?'}{query}"


def fetch_http(
    url: str,
    day: dt.date,
    opener: Callable = urllib.request.urlopen,
    sleep: Callable[[float], None] = time.sleep,
) -> str:
    """One day's body over HTTP with the retry policy of the feed."""
    request = day_request(url, day)
    connection_attempt, status_retries = 0, 0
    while True:
        try:
            with opener(request, timeout=REQUEST_TIMEOUT) as response:
                return response.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            if error.code in RETRY_STATUSES and status_retries < len(STATUS_WAITS):
                sleep(STATUS_WAITS[status_retries])
                status_retries += 1
                continue
            raise
        except CONNECTION_ERRORS:
            if connection_attempt >= len(CONNECTION_WAITS):
                raise
            sleep(CONNECTION_WAITS[connection_attempt])
            connection_attempt += 1


def fetch_file(folder: str, day: dt.date) -> str:
    """One day's saved body from ``<folder>/<day>.json``."""
    with open(os.path.join(folder, f"{day.isoformat()}.json"), encoding="utf-8") as handle:
        return handle.read()


class DayGroup(InputPartition):
    """The days one task fetches, one after the other."""

    def __init__(self, days: list[str]):
        super().__init__(days)
        self.days = days


class ComplaintFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = options
        start = dt.date.fromisoformat(options["start"])
        end = dt.date.fromisoformat(options["end"])
        self.days = [(start + dt.timedelta(days=i)).isoformat() for i in range(max((end - start).days + 1, 0))]
        self.lanes = max(1, int(options.get("max_concurrent_requests", "4")))

    def partitions(self) -> list[InputPartition]:
        lanes = min(self.lanes, len(self.days)) or 1
        return [DayGroup(self.days[i::lanes]) for i in range(lanes)]

    def open(self, request: str, timeout: float):
        return urllib.request.urlopen(request, timeout=timeout)

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)

    def fetch(self, day: dt.date) -> tuple[str | None, int]:
        """One day's body, by the transport that the options name, and the number of requests it took."""
        if self.options.get("transport", "http") == "files":
            return fetch_file(self.options["path"], day), 1
        requests = []

        def opener(request: str, timeout: float):
            requests.append(request)
            return self.open(request, timeout)

        try:
            return fetch_http(self.options["url"], day, opener, self.sleep), len(requests)
        except CONNECTION_ERRORS:
            if self.options.get("keep_failures") != "true":
                raise
            return None, len(requests)

    def read(self, partition: DayGroup) -> Iterator[tuple]:
        for text in partition.days:
            day = dt.date.fromisoformat(text)
            body, attempts = self.fetch(day)
            yield (day, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body, attempts)


class ComplaintFeedSource(DataSource):
    """``complaint_feed``: options start, end (inclusive days), transport, url or path, max_concurrent_requests, keep_failures.

    A day that fails in spite of all retries fails the read. With ``keep_failures`` its body is null instead.
    """

    @classmethod
    def name(cls) -> str:
        return "complaint_feed"

    def schema(self) -> str:
        return BODY_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ComplaintFeedReader(self.options)


def read_feed(
    spark: SparkSession,
    start: dt.date,
    end: dt.date,
    transport: str = "http",
    location: str | None = None,
    max_concurrent_requests: int = 4,
    keep_failures: bool = False,
    source: type[DataSource] = ComplaintFeedSource,
) -> DataFrame:
    """Bodies of every day from ``start`` through ``end``, fetched on the executors."""
    spark.dataSource.register(source)
    reader = (
        spark.read.format(source.name())
        .option("start", start.isoformat())
        .option("end", end.isoformat())
        .option("transport", transport)
        .option("max_concurrent_requests", str(max_concurrent_requests))
        .option("keep_failures", str(keep_failures).lower())
    )
    reader = reader.option("path" if transport == "files" else "url", location or "")
    return reader.load()


def unwrap_bodies(bodies: DataFrame, run_id: int, run_day: dt.date) -> DataFrame:
    """Feed lines (the ``feed_hits`` layout) from response bodies: one line per array element.

    A body that is not one JSON array (malformed, empty, another type or with
    text behind it) raises an error, so a bad response fails the run instead of
    erasing a day. A line's id consists of its day's number and the hit's position
    in that day's body, so it is unique within a run.
    """
    array = F.try_variant_get(parsed_json(F.col("body")), "$", "array<variant>")
    hits = F.when(array.isNotNull(), F.from_json("body", "array<string>")).otherwise(F.raise_error(F.lit("feed response body is not a JSON array")))
    exploded = bodies.select("fetch_day", "fetched_at", F.posexplode(hits).alias("_pos", "payload"))
    return exploded.select(
        (F.shiftleft(F.unix_date("fetch_day").cast("long"), POSITION_BITS) + F.col("_pos")).alias("line_id"),
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(run_day).alias("run_day"),
        "fetch_day",
        "fetched_at",
        F.lit(200).alias("http_status"),
        "payload",
    )


def save_body(folder: str, day: dt.date, hits: list[dict]) -> None:
    """Writes one day's body for the ``files`` transport."""
    with open(os.path.join(folder, f"{day.isoformat()}.json"), "w", encoding="utf-8") as handle:
        json.dump(hits, handle)
