"""Notices against a reading of the records one by one, however the stream is cut."""

from pyspark.sql import functions as F

from hazardcast.operators import history
from hazardcast.plans import streams
from hazardcast.sources.tables import TOPIC, read_table, run_folder
from hazardcast.streaming import notices, risk
from hazardcast.streaming.source import landed_stream


def one_by_one(records):
    read = history.readings(records.withColumnRenamed("timestamp", "published_at"), keep=("published_at",)).where("reason is null")
    last, found = {}, []
    for r in sorted(notices.judged(history.with_composed_names(read)).collect(), key=lambda r: r.published):
        place = r.feed, r.location, r.nature
        at, harmful = last.get(place, (None, False))
        if at is None or r.observed_at > at:
            last[place] = r.observed_at, r.harmful
            if r.harmful != harmful:
                found.append((*place, r.observed_at, "begin" if r.harmful else "clear", r.risque, r.published.published_at))
    return sorted(found, key=repr)


def test_notices_equal_reading_one_by_one(spark, odd, sf001):
    for folder in (odd, sf001):
        wanted = one_by_one(read_table(spark, folder, TOPIC))
        assert len(wanted) > 50 and sorted(map(tuple, streams.hazard_notices(spark, folder).collect()), key=repr) == wanted


def test_triggers_restarts_copies_and_replay_change_nothing(spark, odd):
    records = read_table(spark, odd, TOPIC)
    out = run_folder(spark, "test_notices")
    cuts = records.select(F.percentile(F.unix_micros("timestamp"), [0.3, 0.6]).alias("at")).first().at
    wave = sum((F.unix_micros("timestamp") > c).cast("int") for c in cuts)
    for i in range(3):
        # The first records land again with each later wave.
        records.where((wave == i) | (wave == 0)).repartition(1).write.mode("append").parquet(f"{out}/landing")
        stream = landed_stream(spark, f"{out}/landing", max_files_per_trigger=1)
        risk.run_to_end(notices.start(stream, out, f"{out}/checkpoint", {"availableNow": True}))
    wanted = one_by_one(records)
    assert sorted(map(tuple, notices.read(spark, out).collect()), key=repr) == wanted
    notices.NoticeSink(out)(records.where((wave == 2) | (wave == 0)), 2)
    assert sorted(map(tuple, notices.read(spark, out).collect()), key=repr) == wanted


def test_no_trigger_yet(spark):
    assert notices.read(spark, run_folder(spark, "test_no_notices")).count() == 0
