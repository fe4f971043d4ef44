"""Calling the weather APIs from executors and landing raw answers.

Requests are rows (built by ``sources.watchlists``); ``fetch`` runs them in
``mapInPandas`` over ``partitions`` tasks, which also caps how many calls
run at once.  Each answer is landed raw (status and body, null for a
timeout) with the time it arrived, and parsed later by the feed operators,
so a retried task only repeats the call and never half-parses an answer.

A transport is any picklable callable ``(request_row: dict) -> (status,
body)``.  ``HttpTransport`` adds the API secret itself, inside the task,
so the secret is never a column, a plan literal or a log line.
"""

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, functions as F

CITY_API = "https://api.openweathermap.org/data/2.5/weather"
STATION_API = "https://www.infoclimat.fr/opendata/"

LANDED_CITY_SCHEMA = "request_id bigint, city string, fetched_at timestamp, status int, body string"
LANDED_STATION_SCHEMA = ("request_id bigint, requested string, start_param string, end_param string, "
                         "as_of timestamp, fetched_at timestamp, status int, body string")


@dataclass
class HttpTransport:
    """GET ``base_url`` + the row's query string + secret parameters.

    ``secret_params`` (for example ``{"appid": key}`` or ``{"token": t}``)
    are appended at call time.  Timeouts, connection errors and 5xx/429
    answers are retried ``retries`` times with exponential back-off; the
    last outcome is landed as is (status null for a timeout).
    """
    base_url: str
    secret_params: dict = field(default_factory=dict, repr=False)
    query_column: str = "query"
    timeout: float = 10.0
    retries: int = 2
    backoff: float = 1.0

    def __call__(self, row: dict) -> tuple[int | None, str | None]:
        query = row[self.query_column]
        if self.secret_params:
            query = f"{query}&{urllib.parse.urlencode(self.secret_params)}"
        url = f"{self.base_url}?{query}"
        status, body = None, None
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                    status, body = resp.status, resp.read().decode("utf-8", "replace")
            except urllib.error.HTTPError as err:
                status, body = err.code, err.read().decode("utf-8", "replace")
            except (urllib.error.URLError, http.client.HTTPException, OSError):
                status, body = None, None
            if status is not None and status < 500 and status != 429:
                break
            if attempt < self.retries:
                time.sleep(self.backoff * (2 ** attempt))
        return status, body


def _fetch_partitions(transport, passthrough: list[str]):
    def run(batches):
        for pdf in batches:
            statuses, bodies, arrived = [], [], []
            for row in pdf.to_dict("records"):
                status, body = transport(row)
                statuses.append(status)
                bodies.append(body)
                arrived.append(datetime.now(timezone.utc))
            out = pdf[passthrough].copy()
            out["fetched_at"] = pd.to_datetime(arrived, utc=True)
            out["status"] = pd.array(statuses, dtype="Int32")
            out["body"] = bodies
            yield out
    return run


def fetch(requests: DataFrame, transport, schema: str, partitions: int | None = None) -> DataFrame:
    """Calls ``transport`` once per request row and lands its answer.

    ``schema`` is the landed schema; its columns other than fetched_at,
    status and body are copied from the request row.  ``partitions`` caps
    the number of concurrent callers.
    """
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    passthrough = [n for n in names if n not in ("fetched_at", "status", "body")]
    if partitions:
        requests = requests.repartition(partitions)
    return requests.mapInPandas(_fetch_partitions(transport, passthrough), schema)


def fetch_once(requests: DataFrame, transport, schema: str, path: str, partitions: int | None = None) -> DataFrame:
    """Calls each request once, appends the answers to the table at ``path``
    and returns that table, which can be read as often as needed."""
    fetch(requests, transport, schema, partitions).write.mode("append").parquet(path)
    return requests.sparkSession.read.parquet(path)


def with_request_ids(requests: DataFrame, column: str, poll: str | None = None) -> DataFrame:
    """A request id that differs between requests and between polls: a hash
    of the poll's name (a fresh one by default) and the request's text."""
    return requests.withColumn("request_id", F.xxhash64(F.lit(poll or uuid.uuid4().hex), column))


def city_fetch_requests(requests: DataFrame, poll: str | None = None) -> DataFrame:
    """City requests ready for ``fetch`` into the landed city schema."""
    return with_request_ids(requests, "query", poll)


def station_fetch_requests(requests: DataFrame, as_of: datetime | None = None, poll: str | None = None) -> DataFrame:
    """Station requests with the history API's query string:
    method, format, the repeated ``stations[]`` keys, start and end."""
    as_of = as_of or datetime.now(timezone.utc)
    as_of = (as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)).astimezone(timezone.utc)
    query = F.concat(F.lit("method=get&format=json&"), F.col("stations"),
                     F.lit("&start="), F.col("start_param"), F.lit("&end="), F.col("end_param"))
    return with_request_ids(requests, "stations", poll).select(
        "request_id", F.col("stations").alias("requested"), "start_param", "end_param",
        F.lit(as_of).cast("timestamp").alias("as_of"), query.alias("query"))
