"""Physical plans: no Python in the consumer, one exchange for the
backfill, column pruning and filter push-down reach the scan."""

from hazardcast.plans import feeds, topic


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(p: str) -> list[str]:
    return [line for line in p.splitlines() if "Exchange" in line]


def test_backfill_runs_without_python_and_shuffles_once_by_location(spark, sf001):
    p = plan(topic.risk_alert_backfill(spark, sf001))
    assert "Python" not in p and "ArrowEval" not in p
    required = [e for e in exchanges(p) if "ENSURE_REQUIREMENTS" in e]
    assert len(required) == 1 and "location" in required[0]
    # The only other exchange spreads a table that arrived in too few splits.
    assert all("RoundRobinPartitioning" in e for e in exchanges(p) if e not in required)


def test_backfill_reads_only_the_value(spark, sf001):
    p = plan(topic.risk_alert_backfill(spark, sf001))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<value:binary>" in scan


def test_per_record_jobs_shuffle_once_on_the_record_key(spark, sf001):
    p = plan(topic.risk_labels(spark, sf001))
    keyed = [e for e in exchanges(p) if "hashpartitioning" in e]
    assert len(keyed) == 1 and "hashpartitioning(topic" in keyed[0]
    assert all("RoundRobinPartitioning" in e for e in exchanges(p) if e not in keyed)


def test_copies_collapse_before_the_key_shuffle(spark, sf001):
    p = plan(topic.risk_labels(spark, sf001))
    before_shuffle = p.split("Exchange hashpartitioning(topic")[1]
    assert "Aggregate" in before_shuffle


def test_quality_filter_is_pushed_to_the_scan(spark, sf001):
    df = feeds.flatten_city(spark, sf001).where("request_id < 10")
    p = plan(df)
    assert "PushedFilters: [IsNotNull(request_id), LessThan(request_id,10)]" in p
