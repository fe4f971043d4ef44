"""Hazards that struck the places people subscribed to."""

from pyspark.sql import DataFrame, functions as F

from hazardcast.functions.risk import label_of_rank, severity_rank
from hazardcast.schemas import NATURES


def alerts(subscriptions: DataFrame, spells: DataFrame) -> DataFrame:
    """One row per subscription, feed, location and hazard with a spell of it
    while the subscription ran: how many, the first one's start and the worst level.

    ``subscriptions`` have a ``location``.  All spells of a location and hazard
    meet a subscription in one row, so that a place with many subscribers and
    many spells doesn't multiply them."""
    rank = F.coalesce(*(F.when(F.col("nature") == n, severity_rank(n, "peak")) for n in NATURES))
    histories = spells.groupBy("feed", "location", F.col("nature").alias("struck")).agg(
        F.collect_list(F.struct("started", "cleared", rank.alias("severity"))).alias("spells"))
    begun, ended = F.col("active_from"), F.col("active_until")
    during = F.filter("spells", lambda s: (ended.isNull() | (s["started"] < ended)) & (s["cleared"].isNull() | (s["cleared"] > begun)))
    found = (subscriptions.where(ended.isNull() | (ended > begun)).join(histories.hint("merge"), "location")
             .where(F.col("nature").isNull() | (F.col("nature") == F.col("struck")))
             .select("subscription_id", "place", "feed", "location", F.col("struck").alias("nature"), during.alias("s")).where(F.size("s") > 0))
    peak = F.array_max("s.severity")
    return found.select("subscription_id", "place", "feed", "location", "nature", F.size("s").cast("bigint").alias("episodes"),
                        F.array_min("s.started").alias("first_started"),
                        F.coalesce(*(F.when(F.col("nature") == n, label_of_rank(n, peak)) for n in NATURES)).alias("peak"))
