"""Jobs about what is watched, and who watches."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from hazardcast.functions.text import utc_epoch_seconds_of_text
from hazardcast.operators import city, gaps, history, places, station, subscriptions
from hazardcast.plans.history import observation_history
from hazardcast.sources.tables import CITY_FETCHES, STATION_FETCHES, SUBSCRIPTIONS, WATCH_PERIODS, distinct_records, land, read_table, run_folder

SEASON = datetime(2026, 3, 1, tzinfo=timezone.utc), datetime(2026, 6, 1, tzinfo=timezone.utc)


def watch_gaps(spark: SparkSession, folder: str, start: datetime = SEASON[0], end: datetime = SEASON[1]) -> DataFrame:
    """Stretches of whole hours in which a watched city or station gave no
    data.  Requests that ask for the missing station hours again are written
    to a table beside them."""
    cities = city.flatten(read_table(spark, folder, CITY_FETCHES)).where("error is null").select(
        F.lit("city").alias("feed"), F.col("city").alias("name"), F.col("fetched_at").alias("time"))
    stations = station.explode_hourly(read_table(spark, folder, STATION_FETCHES), fields=["dh_utc"]).select(
        F.lit("station").alias("feed"), F.col("station_id").alias("name"),
        F.timestamp_seconds(utc_epoch_seconds_of_text("dh_utc")).alias("time"))
    periods = read_table(spark, folder, WATCH_PERIODS).where("feed in ('city', 'station')")
    out = run_folder(spark, "watch_gaps")
    found = land(gaps.gaps(periods, cities.unionByName(stations), start, end), f"{out}/gaps")
    gaps.repeat_requests(found).write.parquet(f"{out}/requests")
    return found


def subscriber_alerts(spark: SparkSession, folder: str, edits: int = 2) -> DataFrame:
    """What struck the places people subscribed to.  Subscriptions whose place
    can't be told, even allowing for ``edits`` wrong characters, are written to
    a table beside the alerts."""
    out = run_folder(spark, "subscriber_alerts")
    observations = observation_history(spark, folder)
    wanted = distinct_records(read_table(spark, folder, SUBSCRIPTIONS), ["subscription_id"])
    typed = land(places.folded(wanted, "place", edits), f"{out}/places")
    known = land(places.folded(observations, "location", edits), f"{out}/locations")
    meant = land(places.meant(typed, known, edits), f"{out}/meant").hint("merge")
    wanted.join(meant, "place", "left_anti").write.parquet(f"{out}/unknown")
    return land(subscriptions.alerts(wanted.join(meant, "place"), history.episodes(observations)), f"{out}/alerts")
