"""Topic messages <-> observations.

Decoding reads the value as UTF-8 JSON with the fixed 13-field schema:
extra keys are ignored, missing keys and JSON null give null, a JSON number
in a text field gives its text as written (``81.50`` -> ``"81.50"``), and
what is neither text nor a number gives null there.  The strict decoder keeps only real JSON numbers in numeric fields (a quoted number gives null
for that field alone); the lenient one also reads quoted decimals.  A value
that is null, not JSON or not an object decodes to all nulls and is kept.
"""

from pyspark.sql import Column, DataFrame, functions as F, types as T

from hazardcast.functions.text import NUMBER_PATTERN, RESPELT, as_written, json_kind, single_json
from hazardcast.schemas import (
    FLOAT_FIELDS, OBSERVATION_FIELDS, OBSERVATION_NAMES, OBSERVATION_SCHEMA, OBSERVATION_TEXT_SCHEMA, STRING_FIELDS,
)

# A quoted NaN or infinity in one of the numeric fields: it is text, not a number.
QUOTED_NOT_FINITE = r'("(?:' + "|".join(FLOAT_FIELDS) + r')"\s*:\s*)"(NaN|[+-]?INF|[+-]?Infinity)"'
_NON_FINITE = {'"NaN"': "NaN", '"Infinity"': "Infinity", '"-Infinity"': "-Infinity"}


def value_text(value_col: str = "value") -> Column:
    return F.col(value_col).cast("string")


def _field_columns(d: Column, lenient: bool, names: list[str]) -> list[Column]:
    if not lenient:
        return [d.getField(n).alias(n) for n in names]
    cols = []
    for name, dtype in OBSERVATION_FIELDS:
        if name not in names:
            continue
        raw = d.getField(name)
        if name in FLOAT_FIELDS:
            # A JSON number comes back as its text, a non-finite one as a
            # quoted word, a quoted decimal as the bare decimal.
            special = None
            for quoted, word in _NON_FINITE.items():
                cond = raw == F.lit(quoted)
                special = (F.when(cond, F.lit(word).cast("float")) if special is None
                           else special.when(cond, F.lit(word).cast("float")))
            cols.append(special.when(raw.rlike(NUMBER_PATTERN), raw.cast("float")).alias(name))
        else:
            cols.append(raw.cast(dtype).alias(name))
    return cols


def decode(df: DataFrame, keep=("topic", "partition", "offset"), value_col: str = "value",
           lenient: bool = False, fields=None) -> DataFrame:
    """``keep`` columns (names or columns) followed by the decoded fields:
    all 13, or only ``fields`` (in schema order) when a job needs fewer.

    The value is parsed once into a struct, and the fields are read from
    that struct in a later projection.  Reading each field straight off the
    parse would let the optimizer split it into one parse per field; parsing
    only the fields a job reads saves the conversion of the rest.  Filters on
    decoded fields would be pushed below that projection and repeat the parse:
    put such conditions into an aggregate, or land the rows first.

    Spark's parser accepts more than one JSON object, and respells numbers.
    Only the few values in which that could show are parsed again, strictly.
    """
    names = [n for n in OBSERVATION_NAMES if fields is None or n in fields]
    full = OBSERVATION_TEXT_SCHEMA if lenient else OBSERVATION_SCHEMA
    schema = T.StructType([f for f in full.fields if f.name in names]).simpleString()
    keep_cols = [F.col(c) if isinstance(c, str) else c for c in keep]
    quick = F.from_json(value_text(value_col), schema, {"allowSingleQuotes": "false"})
    parsed = df.select(*keep_cols, value_text(value_col).alias("_text"), quick.alias("_quick"))
    kept = [c for c in parsed.columns if c not in ("_text", "_quick")]
    # A text whose first closing brace is its last character holds one object.
    doubt = F.octet_length(F.substring_index("_text", "}", 1)) + 1 != F.octet_length("_text")
    for name in names:
        value = F.col("_quick").getField(name)
        if name in STRING_FIELDS:
            doubt = doubt | value.rlike(RESPELT)
        elif not lenient:
            doubt = doubt | F.isnan(value) | (F.abs(value) == float("inf"))
    again = single_json(as_written("_text", STRING_FIELDS, () if lenient else FLOAT_FIELDS), schema)
    exact = parsed.select(*kept, F.when(doubt, again).otherwise(F.col("_quick")).alias("_observation"))
    return exact.select(*kept, *_field_columns(F.col("_observation"), lenient, names))


def with_value_kind(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``value_kind``: object, not_object, not_json, or null_value."""
    kind = F.coalesce(json_kind(value_text(value_col)), F.lit("null_value"))
    return df.withColumn("value_kind", kind)


def quarantine_rows(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Records whose value cannot decode as an observation object, with the
    reason: null_value, not_json (empty text included) or not_object."""
    kinded = with_value_kind(df, value_col)
    return (kinded.where(F.col("value_kind") != "object")
            .select("topic", "partition", "offset", F.col("value_kind").alias("reason"), F.col(value_col).alias("value")))


def new_key() -> Column:
    """A fresh random version-4 UUID, as its 36 ASCII bytes."""
    return F.expr("uuid()").cast("binary")


def named_key(feed: str, columns) -> Column:
    """A UUID that the feed's name and ``columns`` decide, as its 36 ASCII bytes."""
    digest = F.md5(F.to_json(F.struct(F.lit(feed), *columns)))
    return F.regexp_replace(digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-3$3-8$4-$5").cast("binary")


def message_value(columns=None) -> Column:
    """The 13 observation fields as one UTF-8 JSON object, nulls written as
    null; a field missing from ``columns`` (when given) is written as null."""
    present = set(OBSERVATION_NAMES if columns is None else columns)
    fields = [(F.col(n) if n in present else F.lit(None)).cast(t).alias(n) for n, t in OBSERVATION_FIELDS]
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    # Spark quotes numbers that are not finite; written bare, the strict decoder reads them back.
    return F.regexp_replace(text, QUOTED_NOT_FINITE, "$1$2").cast("binary")


def encode(df: DataFrame) -> DataFrame:
    """Observation rows -> (key, value) messages under fresh random keys."""
    return df.select(new_key().alias("key"), message_value(df.columns).alias("value"))
