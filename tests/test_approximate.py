"""Jobs without an exact statement, checked against brute force, a round
trip or held-out accuracy."""

import math

from hazardcast.operators import messages
from hazardcast.plans import feeds, topic


def test_encoded_messages_decode_to_the_merged_feeds(spark, sf001):
    encoded = feeds.encode_messages(spark, sf001).cache()
    assert encoded.select("key").distinct().count() == encoded.count()
    decoded = messages.decode(encoded, keep=())
    merged = feeds.merge_feeds(spark, sf001).drop("feed")
    assert decoded.exceptAll(merged).count() == 0 and merged.exceptAll(decoded).count() == 0


def test_published_topic_holds_every_message_once(spark, sf001):
    published = feeds.topic_publish(spark, sf001)
    merged = feeds.merge_feeds(spark, sf001)
    assert published.count() == merged.count()
    assert published.select("key").distinct().count() == published.count()
    assert published.select("topic").distinct().collect()[0][0] == "weather_obs"


def test_station_requests_from_the_watch_list(spark, sf001):
    ids = feeds.station_list_parse(spark, sf001).collect()
    reqs = feeds.station_fetch_requests(spark, sf001).collect()
    assert len(reqs) == math.ceil(len(ids) / 10)
    listed = sorted(s.removeprefix("stations[]=") for r in reqs for s in r["stations"].split("&"))
    assert listed == sorted(r[0] for r in ids)
