"""Matching typed city names with stored ones, allowing for a few wrong letters.

Two names are within ``k`` edits of each other only if some string is left of both when up to ``k`` characters are
deleted from each. So names are joined on what deletions leave of them, and only the few pairs that share such a string
are compared; no typed name meets every city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.sources.places import strip_term


def _one_deleted(name: Column) -> Column:
    positions = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
    return F.transform(positions, lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def what_deletions_leave(name: Column, edits: int) -> Column:
    """``name`` and every string left of it when up to ``edits`` characters are deleted, each once."""
    found = latest = F.array(name)
    for _ in range(edits):
        latest = F.array_distinct(F.flatten(F.transform(latest, _one_deleted)))
        found = F.array_union(found, latest)
    return found


def match_names(typed: DataFrame, cities: DataFrame, max_edits: int = 2) -> DataFrame:
    """The city that each distinct ``typed`` name (column ``typed``) means: ``typed`` and ``match``, NULL if none does.

    An exactly equal ``city`` wins. Otherwise names are compared without outer white space and in lower case, and the
    city that needs the fewest single characters inserted, deleted or replaced wins, if at most ``max_edits``; ties go
    to the first city in code-point order. The index grows with a city name's length to the power of ``max_edits``.
    """
    plain = F.lower(strip_term("name"))
    names = typed.where(F.col("typed").isNotNull()).select(F.col("typed").alias("name")).distinct()
    stored = cities.where(F.col("city").isNotNull()).select(F.col("city").alias("name")).distinct()
    same = stored.select("name", F.lit(True).alias("same"))
    names = names.join(same, "name", "left").withColumn("plain", plain)

    targets = stored.withColumn("plain", plain).groupBy("plain").agg(F.min("name").alias("city"))
    longest = targets.agg(F.max(F.length("plain"))).first()[0] or 0
    wanted = names.where(F.col("same").isNull() & (F.length("plain") <= longest + max_edits)).select("plain").distinct()

    def left_overs(column: str) -> Column:
        return F.explode(F.transform(what_deletions_leave(F.col(column), max_edits), lambda s: F.xxhash64(s))).alias("left_over")

    pairs = wanted.select("plain", left_overs("plain")).join(
        targets.select(F.col("plain").alias("target"), "city", left_overs("plain")), "left_over")
    edits = F.levenshtein("plain", "target", max_edits)
    near = (pairs.select("plain", edits.alias("edits"), "city").where(F.col("edits") >= 0)
            .groupBy("plain").agg(F.min(F.struct("edits", "city")).alias("best")))
    return names.join(near, "plain", "left").select(
        F.col("name").alias("typed"), F.when(F.col("same"), F.col("name")).otherwise(F.col("best.city")).alias("match"))


def import_selections(imported: DataFrame, cities: DataFrame, max_edits: int = 2) -> DataFrame:
    """Selections typed elsewhere, with every typed city replaced by the stored city it means.

    One row per ``import_id``: ``cities`` (matches in the order of the list) and ``unmatched`` (elements without one, as
    typed), each value once, at its first place; ``months`` are the distinct values within 1..12 in order. NULL elements
    are ignored, and a list with nothing left is empty.
    """
    typed = imported.select("import_id", "months", F.posexplode_outer("cities").alias("pos", "typed"))
    found = typed.join(match_names(typed, cities, max_edits), "typed", "left")
    element = F.when(F.col("typed").isNotNull(), F.struct("pos", "typed", "match"))
    lists = found.groupBy("import_id").agg(F.sort_array(F.collect_list(element)).alias("e"), F.any_value("months").alias("m"))
    matched = F.filter("e", lambda x: x["match"].isNotNull())
    rest = F.filter("e", lambda x: x["match"].isNull())
    months = F.filter(F.coalesce("m", F.array().cast("array<int>")), lambda m: m.between(1, 12))
    return lists.select(
        "import_id",
        F.array_distinct(F.transform(matched, lambda x: x["match"])).alias("cities"),
        F.array_distinct(F.transform(rest, lambda x: x["typed"])).alias("unmatched"),
        F.array_sort(F.array_distinct(months)).alias("months"))
