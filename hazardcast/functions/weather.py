"""Station-feed derived values: feels-like temperature and the rain pair."""

from pyspark.sql import Column, functions as F

from hazardcast import rules
from hazardcast.functions.text import decimal_or_null


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_one_decimal(x: Column) -> Column:
    """Round half up to one decimal, in doubles: floor(10x + 0.5) / 10."""
    return F.floor(x * 10 + 0.5) / 10


def feels_like(temperature, wind, profile: str = rules.COMPAT) -> Column:
    """Piecewise wind chill of temperature T (degrees C) and wind V.

    compat: T < 10 and V > 4.8 uses 13.12 + 0.6215 T + (0.3965 T - 11.37) V^0.16;
    T < 10 and V < 4.8 uses T + (0.1345 T - 1.59) V; anything else is T,
    unrounded, so the value jumps around V = 4.8.  corrected: the main
    formula also covers V = 4.8 and the low-wind term is scaled by 0.2, so
    the branches meet.  Null when T or V is null.
    """
    t = _col(temperature).cast("double")
    v = _col(wind).cast("double")
    main = round_one_decimal(F.lit(13.12) + F.lit(0.6215) * t + (F.lit(0.3965) * t - F.lit(11.37)) * F.pow(v, 0.16))
    scale = rules.CHILL_LOW_WIND_SCALE[profile]
    low_term = (F.lit(0.1345) * t - F.lit(1.59)) * v
    low = round_one_decimal(t + (low_term if scale == 1.0 else F.lit(scale) * low_term))
    cold = t < rules.CHILL_MAX_T
    if profile == rules.COMPAT:
        main_wind, low_wind = v > rules.CHILL_WIND_EDGE, v < rules.CHILL_WIND_EDGE
    else:
        main_wind, low_wind = v >= rules.CHILL_WIND_EDGE, v < rules.CHILL_WIND_EDGE
    return (
        F.when(t.isNull() | v.isNull(), F.lit(None).cast("double"))
        .when(cold & main_wind, main)
        .when(cold & low_wind, low)
        .otherwise(t)
    )


def fill_rain(rain_3h_text, rain_1h_text, profile: str = rules.COMPAT) -> tuple[Column, Column]:
    """The station rain pair as doubles.

    compat: when either text is null both totals become 0; corrected: each
    null total becomes 0 on its own.  Otherwise a text is read as a decimal
    number, and empty or non-numeric text gives null for that total alone.
    """
    a, b = _col(rain_3h_text), _col(rain_1h_text)
    zero = F.lit(0.0)
    if profile == rules.COMPAT:
        either_missing = a.isNull() | b.isNull()
        return (F.when(either_missing, zero).otherwise(decimal_or_null(a)),
                F.when(either_missing, zero).otherwise(decimal_or_null(b)))
    return (F.when(a.isNull(), zero).otherwise(decimal_or_null(a)),
            F.when(b.isNull(), zero).otherwise(decimal_or_null(b)))
