"""Which place somebody means, however they spelt its name.

Names are compared without accents, case, spaces and punctuation.  Two names
within k single-character edits share a text that at most k deletions make of
each of them, and so do their first ``PREFIX`` characters.  Those texts are the
keys of the join, so only names that nearly agree are compared at all.
"""

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Characters that the keys of a name are made from; bounds their number.
PREFIX = 16


def fold(name: str) -> str:
    """Letters and digits of the name, in lower case and without accents."""
    return "".join(c for c in unicodedata.normalize("NFD", name).lower() if unicodedata.category(c)[0] == "L" or c.isdecimal())


def shortened(text: str, edits: int) -> set[str]:
    """The text with up to ``edits`` characters left out."""
    found = last = {text}
    for _ in range(edits):
        last = {t[:i] + t[i + 1:] for t in last for i in range(len(t))}
        found = found | last
    return found


def folded(names: DataFrame, column: str, edits: int) -> DataFrame:
    """Distinct names with their folded form and its keys."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            plain = batch["name"].map(fold)
            yield pd.DataFrame({"name": batch["name"], "folded": plain, "keys": plain.map(lambda t: list(shortened(t[:PREFIX], edits)))})
    distinct = names.select(F.col(column).alias("name")).where("name is not null").distinct()
    return distinct.mapInPandas(run, "name string, folded string, keys array<string>")


def meant(places: DataFrame, locations: DataFrame, edits: int = 2) -> DataFrame:
    """(place, location) for every location that each place means: those whose
    name is nearest to it, at most ``edits`` characters away.  A place between
    two different names, or without letters and digits, means none.

    ``places`` and ``locations`` are results of ``folded``.  Their files are
    small for the keys in them, so the joins are told not to send one side
    whole to every task."""
    # One spelling of each folded name, as its keys are the same; so no task has to compare the keys of many names.
    typed = places.where("folded != ''").dropDuplicates(["folded"]).select(F.col("folded").alias("typed"), F.explode("keys").alias("key"))
    known = locations.dropDuplicates(["folded"]).select("folded", F.explode("keys").alias("key"))
    pairs = typed.join(known.hint("merge"), "key").select("typed", "folded").distinct()
    near = pairs.withColumn("distance", F.levenshtein("typed", "folded", edits)).where("distance >= 0")
    best = (near.groupBy("typed", "distance").agg(F.count("*").alias("names"), F.min("folded").alias("folded"))
            .groupBy("typed").agg(F.min(F.struct("distance", "names", "folded")).alias("best"))
            .where("best.names = 1").select("typed", "best.folded"))
    return (places.select(F.col("name").alias("place"), F.col("folded").alias("typed")).join(best.hint("merge"), "typed")
            .join(locations.select(F.col("name").alias("location"), "folded").hint("merge"), "folded").select("place", "location"))
