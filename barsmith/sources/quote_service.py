"""Fetching intraday documents: from the quote service over HTTP, or from a landed archive.

The HTTP fetch runs on the executors with ``mapInPandas``: requests are spread
over tasks and each task calls the service for its own requests, so the
driver never holds documents. The fetcher is a plain function of
``(symbol, month, interval) -> text`` so that any client can be injected.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from http.client import HTTPException

import pandas as pd
from pyspark.sql import DataFrame, functions as F

Fetcher = Callable[[str, str, str], "str | None"]

FETCHED_SCHEMA = "request_symbol string, month string, bar_interval string, fetched_at timestamp, body string"


def http_fetcher(base_url: str, api_key: str, timeout: float = 30.0) -> Fetcher:
    """A fetcher for an intraday time-series endpoint taking symbol, month and interval."""

    def fetch(symbol: str, month: str, interval: str) -> str | None:
        query = urllib.parse.urlencode({
            "function": "TIME_SERIES_INTRADAY", "symbol": symbol, "interval": interval,
            "month": month, "outputsize": "full", "apikey": api_key,
        })
        try:
            with urllib.request.urlopen(f"{base_url}?{query}", timeout=timeout) as resp:
                return resp.read().decode("utf-8")
        except (OSError, HTTPException, UnicodeDecodeError):
            return None

    return fetch


def fetch_documents(requests: DataFrame, fetcher: Fetcher, parallelism: int | None = None, pause: float = 0.0) -> DataFrame:
    """Fetch one document per request row (``symbol``, ``month``, ``bar_interval``) on the executors.

    Requests are spread over ``parallelism`` tasks, by default one per core, and each task waits ``pause``
    seconds between its own. A failed fetch gives a null body, so it is flagged by validation
    rather than stopping the other requests. Write the result before using it twice, since each use fetches anew.
    """
    requests = requests.repartition(parallelism or requests.sparkSession.sparkContext.defaultParallelism)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bodies, stamps = [], []
            for symbol, month, interval in zip(pdf["symbol"], pdf["month"], pdf["bar_interval"]):
                if pause and bodies:
                    time.sleep(pause)
                bodies.append(fetcher(symbol, month, interval))
                stamps.append(pd.Timestamp(dt.datetime.now(dt.timezone.utc)))
            yield pd.DataFrame({
                "request_symbol": pdf["symbol"], "month": pdf["month"], "bar_interval": pdf["bar_interval"],
                "fetched_at": stamps, "body": bodies,
            })

    return requests.select("symbol", "month", "bar_interval").mapInPandas(run, FETCHED_SCHEMA)


def replay_documents(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Serve requests from landed documents instead of the service: the latest landing per request.

    Requests without a landing get a null body. The archive is reduced to one
    row per request before the join, so repeated landings are never paired.
    """
    latest = archive.groupBy("request_symbol", "month", "bar_interval").agg(
        F.max_by(F.struct("fetched_at", "body"), F.struct("fetched_at", "body")).alias("doc"))
    keyed = requests.select(F.col("symbol").alias("request_symbol"), "month", "bar_interval")
    joined = keyed.join(latest, ["request_symbol", "month", "bar_interval"], "left")
    return joined.select("request_symbol", "month", "bar_interval", F.col("doc.fetched_at").alias("fetched_at"),
                         F.col("doc.body").alias("body"))
