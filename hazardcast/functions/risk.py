"""Risk labels as ``CASE WHEN`` chains built from the band tables."""

from pyspark.sql import Column, functions as F

from hazardcast import rules
from hazardcast.functions.text import decimal_or_null


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_band(x: Column, low, low_closed, high, high_closed) -> Column:
    cond = F.lit(True)
    if low is not None:
        cond = cond & ((x >= low) if low_closed else (x > low))
    if high is not None:
        cond = cond & ((x <= high) if high_closed else (x < high))
    return cond


def banded(x: Column, bands, default) -> Column:
    """First matching band's label, else ``default``.  Comparisons with a
    null value are unknown and match nothing; NaN ranks above every number."""
    expr = None
    for low, low_closed, high, high_closed, label in bands:
        cond = _in_band(x, low, low_closed, high, high_closed)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default).cast("string"))


def humidity_number(humidite) -> Column:
    """Humidity text as a number; null when unreadable."""
    return decimal_or_null(_col(humidite))


def rain_risk(humidite, description, read=humidity_number) -> Column:
    """'probable' for high humidity with clouds, or any rain mention.
    ``read`` turns the humidity column into a number; ``F.col`` if it is one."""
    h = read(humidite)
    d = _col(description)
    cond = ((h >= rules.RAIN_HUMIDITY) & d.contains(rules.RAIN_CLOUD_WORD)) | d.contains(rules.RAIN_WORD)
    return F.when(cond, F.lit(rules.PROBABLE)).otherwise(F.lit(rules.NONE))


def heat_risk(temperature, profile: str = rules.COMPAT) -> Column:
    return banded(_col(temperature), rules.HEAT_BANDS[profile], rules.NONE)


def frost_risk(temperature) -> Column:
    return banded(_col(temperature), rules.FROST_BANDS, rules.NONE)


def gust_risk(wind, factor: float = 1.0) -> Column:
    """Gust bands on ``factor * wind``; factor 3.6 converts m/s to km/h."""
    w = _col(wind)
    if factor != 1.0:
        w = w.cast("double") * F.lit(factor)
    return banded(w, rules.GUST_BANDS, rules.NONE)


def humidity_risk(humidite, profile: str = rules.COMPAT, read=humidity_number) -> Column:
    return banded(read(humidite), rules.HUMIDITY_BANDS[profile], rules.HUMIDITY_DEFAULT[profile])


def risk_label_columns(profile: str = rules.COMPAT) -> dict[str, Column]:
    """The five ``risque_*`` columns over observation columns."""
    return {
        "risque_pluie": rain_risk("humidite", "description"),
        "risque_chaleur": heat_risk("temperature", profile),
        "risque_gel": frost_risk("temperature"),
        "risque_rafale": gust_risk("vent"),
        "risque_humidite": humidity_risk("humidite", profile),
    }


def severity_rank(nature: str, label) -> Column:
    """0-based severity of a label within its hazard; null for null."""
    label = _col(label)
    expr = None
    for rank, name in enumerate(rules.SEVERITY[nature]):
        cond = label == F.lit(name)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr


def label_of_rank(nature: str, rank) -> Column:
    """Inverse of ``severity_rank``."""
    names = F.array(*[F.lit(n) for n in rules.SEVERITY[nature]])
    return F.try_element_at(names, _col(rank) + 1)


def is_harmful(risque) -> Column:
    """A level raises an alert unless its text contains a harmless marker.
    Null levels are not harmful."""
    r = _col(risque)
    cond = r.isNotNull()
    for marker in rules.HARMLESS_MARKERS:
        cond = cond & ~r.contains(marker)
    return cond
