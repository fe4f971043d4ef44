"""Both feeds as whole jobs: ask the weather APIs, land the answers, publish.

Each poll asks once for everything watched.  Requests are numbered and landed
before they are sent, and answers before they are read, so a retried task
repeats its calls but never an answer, and reading again calls nobody.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from hazardcast.functions.text import utc_text
from hazardcast.operators import city, station
from hazardcast.plans.feeds import TOPIC_NAME, publish_rows
from hazardcast.schemas import OBSERVATION_FIELDS, OBSERVATION_NAMES
from hazardcast.sources import http
from hazardcast.sources.tables import land, run_folder
from hazardcast.sources.watchlists import city_requests, parse_station_list, station_requests

CITY_ANSWERS = "request_id bigint, poll_time timestamp, city string, fetched_at timestamp, status int, body string"
STATION_ANSWERS = ("request_id bigint, poll_time timestamp, requested string, start_param string, end_param string, "
                   "fetched_at timestamp, status int, body string")


def _at_each(requests: DataFrame, times: list[datetime], job: str) -> DataFrame:
    """Each request at each of the poll times (with time zone), landed under an id of its own."""
    polls = requests.withColumn("poll_time", F.explode(F.transform(F.lit([int(t.timestamp()) for t in times]), F.timestamp_seconds)))
    return land(polls.withColumn("request_id", F.monotonically_increasing_id()), f"{run_folder(requests.sparkSession, job)}/requests")


def city_polls(watch: DataFrame, times: list[datetime]) -> DataFrame:
    """One request per distinct city text and poll time."""
    return _at_each(city_requests(watch), times, "city_polls")


def station_polls(lines: DataFrame, times: list[datetime], batch_size: int = 10) -> DataFrame:
    """Requests for the two hours before each poll time, of up to ``batch_size`` stations each."""
    groups = station_requests(parse_station_list(lines), batch_size=batch_size).select(F.col("stations").alias("requested"))
    start = F.replace(F.substring(utc_text(F.col("poll_time") - F.expr("interval 2 hours")), 1, 13), F.lit(" "), F.lit("-"))
    polls = _at_each(groups, times, "station_polls").withColumns(
        {"start_param": start, "end_param": F.substring(utc_text("poll_time"), 1, 10)})
    return polls.withColumn("query", F.concat(F.lit("method=get&format=json&"), "requested", F.lit("&start="), "start_param",
                                              F.lit("&end="), "end_param"))


def city_observations(answers: DataFrame) -> DataFrame:
    """What usable answers say, timed by their poll."""
    flat = city.flatten(answers.withColumn("fetched_at", F.col("poll_time")), keep=("poll_time",))
    return city.as_observations(flat, keep=("poll_time",))


def station_observations(answers: DataFrame) -> DataFrame:
    """The listed readings of usable answers, cleaned."""
    return station.normalize(station.explode_hourly(answers, keep=("poll_time",)), keep=("poll_time",))


def publish(requests: DataFrame, transport, schema: str, read: Callable[[DataFrame], DataFrame], job: str,
            topic: str = TOPIC_NAME, kafka: dict | None = None, out: str | None = None, offset_base: int | None = None) -> DataFrame:
    """Asks each request once, lands every answer, timeouts included, and
    publishes what ``read`` makes of them.  Returns the published rows: the
    columns of ``read``, with observation fields in the types of the messages.

    With a folder ``out`` and an ``offset_base``, a second call replaces what the first one wrote."""
    out = out or run_folder(requests.sparkSession, job)
    answers = land(http.fetch(requests, transport, schema), f"{out}/answers")
    rows, types = read(answers), dict(OBSERVATION_FIELDS)
    rows = rows.select(*(F.col(c).cast(types[c]).alias(c) if c in types else c for c in rows.columns))
    missing = {n: F.lit(None).cast(types[n]) for n in OBSERVATION_NAMES if n not in rows.columns}
    return publish_rows(requests.sparkSession, rows.withColumns(missing), None, job, topic, kafka, out, offset_base)
