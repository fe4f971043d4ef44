"""Risk bands and label orders, as data.

A band is (low, low_closed, high, high_closed, label); ``None`` means
unbounded.  The first band that matches wins and a value that matches none
gets the profile's default label.  Two profiles share the same code path:

* ``compat``     the established alert rules, gaps and quirks included;
* ``corrected``  gap-free heat bands, no label for unreadable humidity, and
                 roll-ups by severity instead of by text order.
"""

import unicodedata


def nfc(text: str) -> str:
    return unicodedata.normalize("NFC", text)


NONE = "aucun"
LOW = "bas"
LIGHT = nfc("léger")
MODERATE = nfc("modéré")
HIGH = nfc("élevé")
EXTREME = nfc("extrême")
SEVERE = nfc("sévère")
STRONG = "fort"
VERY_STRONG = nfc("très fort")
PROBABLE = "probable"

COMPAT = "compat"
CORRECTED = "corrected"
PROFILES = (COMPAT, CORRECTED)

# Heat, on the temperature in degrees C.  The compat bands keep the gaps
# [32, 33) and [39, 40) of the established rules.
HEAT_BANDS = {
    COMPAT: [(27, True, 32, False, MODERATE), (33, True, 39, False, HIGH), (40, True, None, False, EXTREME)],
    CORRECTED: [(27, True, 33, False, MODERATE), (33, True, 40, False, HIGH), (40, True, None, False, EXTREME)],
}

# Frost, on the temperature; bands closed above.
FROST_BANDS = [(-2, False, 0, True, LIGHT), (-5, False, -2, True, MODERATE), (None, False, -5, True, SEVERE)]

# Gust, on the wind value as published; bands closed below.
GUST_BANDS = [(30, True, 50, False, MODERATE), (50, True, 80, False, STRONG), (80, True, None, False, VERY_STRONG)]

# Humidity, in percent.  compat gives HIGH to anything else, unreadable
# text included; corrected labels only readable values.
HUMIDITY_BANDS = {
    COMPAT: [(None, False, 40, False, LOW), (40, True, 70, False, MODERATE)],
    CORRECTED: [(None, False, 40, False, LOW), (40, True, 70, False, MODERATE), (70, True, None, False, HIGH)],
}
HUMIDITY_DEFAULT = {COMPAT: HIGH, CORRECTED: None}

# Rain: humidity at or above this and a cloudy sky, or any rain mention.
RAIN_HUMIDITY = 70
RAIN_CLOUD_WORD = "cloud"
RAIN_WORD = "rain"

# Severity order of each hazard, mildest first (corrected roll-ups).
SEVERITY = {
    "pluie": [NONE, PROBABLE],
    "chaleur": [NONE, MODERATE, HIGH, EXTREME],
    "gel": [NONE, LIGHT, MODERATE, SEVERE],
    "rafale": [NONE, MODERATE, STRONG, VERY_STRONG],
    "humidite": [LOW, MODERATE, HIGH],
}

# A level is harmless, and raises no alert, when its text contains one of these.
HARMLESS_MARKERS = (NONE, LOW)

# Feels-like temperature (wind chill) constants.
CHILL_MAX_T = 10.0
CHILL_WIND_EDGE = 4.8
CHILL_LOW_WIND_SCALE = {COMPAT: 1.0, CORRECTED: 0.2}

# Factor from metres per second to km/h, for feeds that publish m/s winds.
MS_TO_KMH = 3.6
