"""Text, JSON and time helpers as Spark column expressions.

Time helpers work from epoch arithmetic, so their results never depend on
the session time zone of the caller.
"""

from pyspark.sql import Column, functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"
# A JSON number as Spark writes it back out (exponent allowed).
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
# What the parser makes of values that it respells or that are no text: 81.5, 1.0E2, 0 (from -0), true, an object.
RESPELT = r'^(?:-?[0-9][0-9]*[.E].*|-?0|true|false|"?[+-]?(?:NaN|INF|Infinity)"?|[\[{].*)$'
# Put before marked strings; no other JSON value begins with it.
STRING_MARK = "s"
# Observation time text: yyyy-MM-dd HH:mm:ss.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(c, dtype: str = "double") -> Column:
    """Text read as a decimal number, surrounding white space ignored;
    null for null, empty or non-numeric text (so ``n/a`` and ``NaN`` too)."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.regexp_extract(c, DECIMAL_PATTERN, 1).cast(dtype))


def json_number(text) -> Column:
    """A JSON number or quoted decimal as a double; null for anything else, NaN included."""
    text = _col(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))


def form_encode(c) -> Column:
    """HTML form encoding of the UTF-8 text: letters, digits, '.', '-' and
    '_' unchanged, space as '+', every other byte as %XX."""
    return F.replace(F.url_encode(_col(c)), F.lit("*"), F.lit("%2A"))


def _two_digits(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def utc_text(ts) -> Column:
    """A timestamp as its UTC wall clock, ``yyyy-MM-dd HH:mm:ss``."""
    secs = F.unix_seconds(_col(ts))
    days = F.floor(secs / 86400)
    sod = secs - days * 86400
    return F.when(
        secs.isNotNull(),
        F.concat(
            F.date_from_unix_date(days.cast("int")).cast("string"), F.lit(" "),
            _two_digits(F.floor(sod / 3600)), F.lit(":"), _two_digits(F.floor(sod % 3600 / 60)), F.lit(":"),
            _two_digits(sod % 60),
        ),
    )


def utc_epoch_seconds_of_text(c) -> Column:
    """Epoch seconds of a ``yyyy-MM-dd HH:mm:ss`` text read as UTC; null
    unless the text has exactly that form and names a real time."""
    c = _col(c)
    date = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    hh = F.substring(c, 12, 2).cast("int")
    mi = F.substring(c, 15, 2).cast("int")
    ss = F.substring(c, 18, 2).cast("int")
    ok = c.rlike(TIMESTAMP_TEXT_PATTERN) & date.isNotNull() & (hh <= 23) & (mi <= 59) & (ss <= 59)
    return F.when(ok, F.unix_date(date).cast("long") * 86400 + hh * 3600 + mi * 60 + ss)


def hour_start(ts) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def single_json(text, schema: str) -> Column:
    """The text read as one JSON value of ``schema``; null if it is another
    one, is followed by more text, or uses single quotes.  As the only
    element of an array, the text must end where its value does."""
    alone = F.from_json(F.concat(F.lit("["), _col(text), F.lit("]")), f"array<{schema}>", {"allowSingleQuotes": "false"})
    return F.get(F.filter(F.array(alone), lambda a: F.size(a) == 1), F.lit(0))[0]


def json_members(text) -> Column:
    """Top-level members of the text, as a map from keys to texts, if it is one JSON object; else null."""
    text, schema = _col(text), "map<string,string>"
    # A text whose first closing brace is its last character holds one value.
    alone = F.octet_length(F.substring_index(text, "}", 1)) + 1 == F.octet_length(text)
    quick = F.from_json(text, schema, {"allowSingleQuotes": "false"})
    return F.when(alone, quick).otherwise(single_json(text, schema))


def marked_strings(text, key: str) -> Column:
    """JSON text in which string values of ``key`` begin with ``STRING_MARK``, which tells them from numbers."""
    return F.regexp_replace(_col(text), rf'("{key}"\s*:\s*")', f"$1{STRING_MARK}")


def as_written(text, texts: list[str], numbers: list[str] = ()) -> Column:
    """JSON text whose members read as they are written: for the keys
    ``texts``, numbers become strings of the same spelling and all but strings
    and numbers are left out; for the keys ``numbers``, quoted words like
    "NaN", which the parser takes for numbers, become null."""
    keys = f'"(?:{"|".join(texts)})"'
    text = F.regexp_replace(_col(text), rf'({keys}\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')
    text = F.regexp_replace(text, rf'{keys}(\s*:\s*(?:true|false|[+-]?(?:NaN|INF|Infinity)|[\[{{]))', '"-"$1')
    if numbers:
        text = F.regexp_replace(text, rf'("(?:{"|".join(numbers)})"\s*:\s*)"(?:NaN|[+-]?INF|[+-]?Infinity)"', "$1null")
    return text


def is_json_object(text) -> Column:
    """True when the text parses as one JSON object (NaN numbers allowed)."""
    return single_json(text, "map<string,string>").isNotNull()


def json_kind(text) -> Column:
    """'object', 'not_object' (valid JSON of another kind), 'not_json', or
    null for a null input."""
    text = _col(text)
    return (
        F.when(text.isNull(), F.lit(None))
        .when(is_json_object(text), F.lit("object"))
        .when(F.try_parse_json(text).isNotNull(), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )
