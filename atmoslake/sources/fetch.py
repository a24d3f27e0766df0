"""Collection: call the provider APIs for planned requests and land the responses.

Requests are spread over executor tasks with ``mapInPandas``; each task
calls the transport one request at a time (providers rate-limit per key, so
parallelism is set by the number of partitions, not by threads).  API keys
are read from the environment on the executor and appended to the URL only
inside the transport, so they never appear in a column, a plan or an error
text.  The result is meant to be written once to the landing table and read
from there: re-running the plan would call the APIs again.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmoslake.schemas import RESPONSES

# Environment variables holding each feed's API key, and the query parameter
# the provider expects it in.
API_KEY_ENV = {"weather": "OPENWEATHERMAP_API_KEY", "air_quality": "AIRVISUAL_API_KEY"}
API_KEY_PARAM = {"weather": "appid", "air_quality": "key"}

Transport = Callable[[str, str], tuple[int | None, str | None]]

# Turns requests into one response row each (schema RESPONSES).
Provider = Callable[[DataFrame], DataFrame]


class HttpTransport:
    """GET over HTTPS with a timeout and bounded retries on connection errors.

    Returns (status, body); an HTTP error status is a response, not a
    failure.  A request that never gets a response returns (None, None).
    """

    def __init__(self, timeout: float = 10.0, retries: int = 2, backoff: float = 1.0):
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff

    def __call__(self, feed: str, url: str) -> tuple[int | None, str | None]:
        key = os.environ.get(API_KEY_ENV.get(feed, ""), "")
        full = f"{url}&{API_KEY_PARAM[feed]}={key}" if key else url
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(full, timeout=self.timeout) as response:
                    return response.status, response.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as error:
                return error.code, error.read().decode("utf-8", errors="replace")
            except (urllib.error.URLError, TimeoutError, OSError):
                if attempt < self.retries:
                    time.sleep(self.backoff * (attempt + 1))
        return None, None


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _fetch_partition(transport: Transport,
                     min_interval: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    columns = RESPONSES.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_call = None
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                if min_interval and last_call is not None:
                    wait = min_interval - (time.monotonic() - last_call)
                    if wait > 0:
                        time.sleep(wait)
                last_call = time.monotonic()
                fetched_at = _utc_now()
                try:
                    status, body = transport(row.feed, row.url)
                except Exception:
                    status, body = None, None
                out.append((row.request_id, row.feed, row.location_id, row.city, row.state, row.country,
                            row.run_id, fetched_at, _utc_now(), status, body))
            frame = pd.DataFrame(out, columns=columns)
            frame["status"] = frame["status"].astype("Int32")
            yield frame
    return run


def http_provider(transport: Transport | None = None, partitions: int | None = None,
                  min_interval: float = 0.0) -> Provider:
    """The providers' APIs, called from executors.

    ``partitions`` sets how many tasks call them at once and ``min_interval``
    the least time, in seconds, between two calls of one task: together they
    bound the rate of requests.
    """
    fetch = _fetch_partition(transport or HttpTransport(), min_interval)

    def answer(requests: DataFrame) -> DataFrame:
        planned = requests.repartition(partitions) if partitions else requests
        return planned.select("request_id", "feed", "location_id", "city", "state", "country", "run_id", "url").mapInPandas(fetch, RESPONSES)

    return answer


def fetch_responses(requests: DataFrame, locations: DataFrame, run_id: str,
                    transport: Transport | None = None, partitions: int | None = None,
                    min_interval: float = 0.0, attempt: str = "") -> DataFrame:
    """One landed-response row per planned request of run ``run_id``.

    ``requests`` is the output of ``plan_requests``; state and country come
    from the catalog.  ``request_id`` is a hash of run, attempt, feed and
    location: a retried task produces the same ids, and a later ``attempt`` at
    the same run produces new ones.  ``http_provider`` explains the rest.
    """
    catalog = locations.select("location_id", "state", "country")
    planned = (requests.join(catalog, "location_id", "left")
               .withColumn("run_id", F.lit(run_id))
               .withColumn("request_id", F.xxhash64("run_id", F.lit(attempt), "feed", "location_id")))
    return http_provider(transport, partitions, min_interval)(planned)


def land(responses: DataFrame, landing_path: str) -> None:
    """Append fetched responses to the landing folder (the only action that calls the APIs)."""
    responses.write.mode("append").parquet(landing_path)
