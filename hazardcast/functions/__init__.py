"""Column expressions shared by the operators.  All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from hazardcast.functions.text import (
    decimal_or_null, form_encode, utc_text, utc_epoch_seconds_of_text, hour_start, is_json_object,
    json_kind,
)
from hazardcast.functions.weather import feels_like, fill_rain
from hazardcast.functions.risk import (
    banded, rain_risk, heat_risk, frost_risk, gust_risk, humidity_risk, risk_label_columns,
    severity_rank, label_of_rank, is_harmful,
)

__all__ = [
    "decimal_or_null", "form_encode", "utc_text", "utc_epoch_seconds_of_text", "hour_start",
    "is_json_object", "json_kind", "feels_like", "fill_rain", "banded", "rain_risk", "heat_risk",
    "frost_risk", "gust_risk", "humidity_risk", "risk_label_columns", "severity_rank",
    "label_of_rank", "is_harmful",
]
