"""All DuckDB statements of what the jobs return, by job name."""

from hazardcast.plans.feeds_sql import ORACLES as FEED_ORACLES
from hazardcast.plans.topic_sql import ORACLES as TOPIC_ORACLES

ORACLE_SQL = {**TOPIC_ORACLES, **FEED_ORACLES}
