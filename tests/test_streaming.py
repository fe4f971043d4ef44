"""Streams end in the batch answer; replayed batches add nothing."""

from pyspark.sql import functions as F

from hazardcast.operators import risk
from hazardcast.plans import topic
from hazardcast.sinks import versioned
from hazardcast.sources.tables import TOPIC, read_table, run_folder
from hazardcast.streaming import landing, risk as risk_streams
from hazardcast.streaming.source import landed_stream

TO_END = {"availableNow": True}


def land_in_files(spark, sf001, folder, parts=4):
    records = read_table(spark, sf001, TOPIC)
    # Land out of order across several files, so the stream sees several batches.
    records.orderBy(F.xxhash64("offset")).repartition(parts).write.mode("append").parquet(folder)


def same(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_update_stream_over_several_files_equals_batch(spark, sf001):
    out = run_folder(spark, "test_update_stream")
    land_in_files(spark, sf001, f"{out}/landing")
    q = risk_streams.state_stream(landed_stream(spark, f"{out}/landing", max_files_per_trigger=1),
                                  f"{out}/state", f"{out}/cp", output_mode="update", trigger=TO_END)
    risk_streams.run_to_end(q)
    assert versioned.latest_version(spark, f"{out}/state") >= 3
    assert same(risk_streams.latest(spark, f"{out}/state").select(*topic.risk_rollup(spark, sf001).columns),
                topic.risk_rollup(spark, sf001))


def test_restart_resumes_from_checkpoint(spark, sf001):
    out = run_folder(spark, "test_restart")
    records = read_table(spark, sf001, TOPIC)
    half = F.col("offset") % 2 == 0
    records.where(half).write.mode("append").parquet(f"{out}/landing")
    first = landed_stream(spark, f"{out}/landing", max_files_per_trigger=1)
    risk_streams.run_to_end(risk_streams.alert_stream(first, f"{out}/alerts", f"{out}/cp", trigger=TO_END))
    before = versioned.latest_version(spark, f"{out}/alerts")
    records.where(~half).write.mode("append").parquet(f"{out}/landing")
    again = landed_stream(spark, f"{out}/landing", max_files_per_trigger=1)
    risk_streams.run_to_end(risk_streams.alert_stream(again, f"{out}/alerts", f"{out}/cp", trigger=TO_END))
    assert versioned.latest_version(spark, f"{out}/alerts") > before
    assert same(risk_streams.latest(spark, f"{out}/alerts"), topic.risk_alert_backfill(spark, sf001))


def test_replayed_batch_rewrites_its_version(spark, sf001):
    out = run_folder(spark, "test_replay")
    state = topic.risk_rollup(spark, sf001)
    sink = risk_streams.VersionedSink(f"{out}/alerts", to_alerts=True)
    sink(state, 0)
    sink(state, 0)
    assert same(risk_streams.latest(spark, f"{out}/alerts"), risk.alerts_from_state(state))
    merge = risk_streams.VersionedSink(f"{out}/merged", keys=("location",))
    merge(state, 0)
    merge(state.where(F.col("location").isNull()), 1)
    merge(state.where(F.col("location").isNull()), 1)
    assert same(risk_streams.latest(spark, f"{out}/merged"), state)


def test_landing_stream_adds_no_row_twice(spark, sf001):
    out = run_folder(spark, "test_landing")
    land_in_files(spark, sf001, f"{out}/landing", parts=2)
    sink = landing.LandingSink(f"{out}/obs", f"{out}/quarantine")
    q = landing.start_foreach(landed_stream(spark, f"{out}/landing", max_files_per_trigger=1), sink,
                              f"{out}/cp", trigger=TO_END)
    risk_streams.run_to_end(q)
    # A replay of an already landed batch, and a re-landed copy of every record.
    sink(spark.read.parquet(f"{out}/landing"), 99)
    obs = spark.read.parquet(f"{out}/obs")
    assert obs.count() == obs.select("topic", "partition", "offset").distinct().count()
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert obs.count() + quarantined == topic.read_topic(spark, sf001).count()


def test_alert_stream_notifies_each_committed_batch(spark, sf001):
    out = run_folder(spark, "test_notify")
    land_in_files(spark, sf001, f"{out}/landing", parts=2)
    seen = {}

    def notify(rows, batch_id):
        seen[batch_id] = rows.count()

    q = risk_streams.alert_stream(landed_stream(spark, f"{out}/landing", max_files_per_trigger=1),
                                  f"{out}/alerts", f"{out}/cp", trigger=TO_END, notify=notify)
    risk_streams.run_to_end(q)
    final = risk_streams.latest(spark, f"{out}/alerts")
    assert len(seen) >= 2 and seen[max(seen)] == final.count()


def test_feed_sink_publishes_each_request_once(spark, sf001):
    out = run_folder(spark, "test_feed_sink")
    fetches = read_table(spark, sf001, "city_fetches")
    first = fetches.where("request_id % 2 = 0")
    # The second batch re-lands some requests of the first one.
    second = fetches.where("request_id % 2 = 1").unionByName(first.where("request_id % 3 = 0"))
    sink = landing.FeedSink(f"{out}/published", f"{out}/topic", f"{out}/rejects", "city")
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)
    published = spark.read.parquet(f"{out}/published")
    rejects = spark.read.parquet(f"{out}/rejects")
    assert published.count() == published.select("request_id").distinct().count()
    handled = published.select("request_id").unionByName(rejects.select("request_id"))
    assert handled.count() == fetches.select("request_id").distinct().count()
    envelope = spark.read.parquet(f"{out}/topic")
    assert envelope.count() == published.count()
    assert envelope.select("partition", "offset").distinct().count() == envelope.count()


def test_ordered_merge_gives_the_same_table_in_any_order(spark, sf001):
    from hazardcast.operators import station
    from hazardcast.plans import feeds

    cleaned = station.normalize(feeds.readings(spark, sf001, keep=("fetched_at",)), keep=("fetched_at",)) \
        .where("timestamp IS NOT NULL")
    early, late = cleaned.where("request_id % 2 = 0"), cleaned.where("request_id % 2 = 1")
    keys, order = ["station_id", "timestamp"], feeds.READINGS_NEWEST_FIRST
    out = run_folder(spark, "test_ordered_merge")
    versioned.merge(late, f"{out}/a", 0, keys, order=order)
    versioned.merge(early, f"{out}/a", 1, keys, order=order)
    versioned.merge(cleaned, f"{out}/b", 0, keys, order=order)
    assert same(versioned.read_latest(spark, f"{out}/a"), versioned.read_latest(spark, f"{out}/b").select(
        *versioned.read_latest(spark, f"{out}/a").columns))


def test_corrected_stream_equals_corrected_backfill(spark, sf001):
    from hazardcast import rules

    out = run_folder(spark, "test_corrected_stream")
    land_in_files(spark, sf001, f"{out}/landing", parts=2)
    q = risk_streams.alert_stream(landed_stream(spark, f"{out}/landing", max_files_per_trigger=1),
                                  f"{out}/alerts", f"{out}/cp", trigger=TO_END, profile=rules.CORRECTED)
    risk_streams.run_to_end(q)
    assert same(risk_streams.latest(spark, f"{out}/alerts"), topic.risk_alert_backfill_corrected(spark, sf001))


def test_streams_read_directories_and_empty_topics(spark, sf001):
    from hazardcast.plans import streams, topic as topic_plans

    out = run_folder(spark, "test_directory_topic")
    rows = spark.read.parquet(f"{sf001}/topic_messages.parquet").limit(400)
    rows.repartition(3).write.parquet(f"{out}/full/topic_messages.parquet")
    rows.limit(0).write.parquet(f"{out}/none/topic_messages.parquet")
    wanted = topic_plans.risk_alert_backfill(spark, f"{out}/full")
    found = streams.alert_sink(spark, f"{out}/full")
    assert wanted.count() > 0 and found.exceptAll(wanted).count() == wanted.exceptAll(found).count() == 0
    assert streams.alert_sink(spark, f"{out}/none").count() == 0
    assert streams.observation_landing_stream(spark, f"{out}/none").count() == 0
    assert streams.observation_landing_stream(spark, f"{out}/full").count() > 300
