"""Advice and how well it holds up: the best month in hindsight and under other limits, and places not thought of."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions import percent_of_days
from almanac.operators import ranking, selection


def recommendation_backtest(partials: DataFrame) -> DataFrame:
    """For every city and year, how the month that earlier years advised turned out.

    One row per city and test year with earlier days and with days in the advised month. ``expected_percent`` is the
    advised month's friendly share over all earlier years, ``actual_percent`` that of the test year, ``top_month`` and
    ``top_percent`` the best that the test year had to offer. Works on sums per (city, year, month): each month's years
    are added up once, year after year, and later years never influence a row.
    """
    sums = partials.groupBy("city", "year", "month").agg(F.sum("days").alias("days"), F.sum("friendly_days").alias("friendly"))
    # A month without days in a test year still counts with its earlier ones, so every month gets all years of its city.
    years = F.collect_set("year").over(Window.partitionBy("city"))
    months = sums.withColumn("years", years).groupBy("city", "month").agg(
        F.any_value("years").alias("years"), F.map_from_entries(F.collect_list(F.struct("year", F.struct("days", "friendly")))).alias("own"))
    filled = months.select("city", "month", "own", F.explode("years").alias("test_year")).withColumn(
        "now", F.try_element_at("own", F.col("test_year")))
    earlier = Window.partitionBy("city", "month").orderBy("test_year").rowsBetween(Window.unboundedPreceding, -1)
    tested = filled.select(
        "city", "month", "test_year",
        percent_of_days(F.sum("now.friendly").over(earlier), F.sum("now.days").over(earlier)).alias("expected_percent"),
        percent_of_days("now.friendly", "now.days").alias("actual_percent"))
    advised = ranking.winner_agg("expected_percent", True, "month", ["month", "expected_percent", "actual_percent"])
    top = ranking.winner_agg("actual_percent", True, "month", ["month", "actual_percent"])
    return tested.groupBy("city", "test_year").agg(advised.alias("a"), top.alias("t")).where(
        F.col("a.actual_percent").isNotNull()).select(
        "city", "test_year", F.col("a.month").alias("advised_month"), "a.expected_percent", "a.actual_percent",
        F.col("t.month").alias("top_month"), F.col("t.actual_percent").alias("top_percent"),
        (F.col("t.actual_percent") - F.col("a.actual_percent")).alias("missed_percent"))


#: Limits of a travel-friendly day that are tried: lowest and highest average temperature, precipitation and wind.
LIMITS = {"lowest": (16.0, 18.0, 20.0), "highest": (26.0, 28.0, 30.0), "rain": (0.5, 1.0, 2.0), "wind": (20.0, 25.0, 30.0)}


def best_month_robustness(days: DataFrame, limits: Mapping[str, Sequence[float]] = MappingProxyType(LIMITS)) -> DataFrame:
    """How often each month is a city's best under stricter and looser limits of a travel-friendly day.

    Every combination of the ``limits`` is one setting, under which each city has one winner, chosen as the best month
    is. One row per (city, month) that wins at least once: settings won, the lowest and highest share it won with, and
    whether the usual limits name it. A day is read once: what matters is only how many of each kind of limit it
    passes, so days are counted by that, and the settings are answered from these few counts.
    """
    passed = {
        "lowest": lambda v: F.col("average_temperature_c") >= v, "highest": lambda v: F.col("average_temperature_c") <= v,
        "rain": lambda v: F.col("precipitation_mm") < v, "wind": lambda v: F.col("max_wind_speed_kmh") < v}
    kinds = list(passed)
    # Bit i of a kind's number says whether the day passes its i-th limit.
    bits = [sum((passed[k](v).cast("int") * (1 << i) for i, v in enumerate(limits[k])), F.lit(0)).alias(k) for k in kinds]
    counts = days.groupBy("city", "month", "is_travel_friendly_day", *bits).agg(F.count("*").alias("days"))

    def friendly(setting: tuple[int, ...]) -> Column:
        ok = F.lit(True)
        for kind, i in zip(kinds, setting):
            ok = ok & (F.col(kind).bitwiseAND(F.lit(1 << i)) != 0)
        return F.sum(F.when(ok, F.col("days")).otherwise(0))

    settings = itertools.product(*[range(len(limits[k])) for k in kinds])
    usual = F.sum(F.when(F.col("is_travel_friendly_day"), F.col("days")).otherwise(0))
    months = counts.groupBy("city", "month").agg(F.sum("days").alias("days"), F.array(usual, *map(friendly, settings)).alias("friendly"))
    shares = months.select("city", "month", "days", F.posexplode("friendly").alias("setting", "n")).withColumn(
        "percent", percent_of_days("n", "days"))
    winners = shares.groupBy("city", "setting").agg(ranking.winner_agg("percent", True, "month", ["month", "percent"]).alias("w"))
    tried = F.col("setting") > 0
    return winners.groupBy("city", F.col("w.month").alias("month")).agg(
        F.count_if(tried).cast("int").alias("settings_won"), F.min(F.when(tried, F.col("w.percent"))).alias("lowest_percent"),
        F.max(F.when(tried, F.col("w.percent"))).alias("highest_percent"), F.max(~tried).alias("is_advised"),
    ).where("settings_won > 0")


def suggest_destinations(chosen: DataFrame, month_parts: DataFrame, k: int = 3) -> DataFrame:
    """For every selection with chosen months, the ``k`` cities it doesn't name that suit these months best.

    Cities rank by their friendly share over the chosen months, ties by name. There are at most 4,095 sets of months, so
    cities are ranked once for each set in use, as deep as any selection needs that names some of the best itself.
    """
    wanted = chosen.where(F.size("months") > 0).select("selection_id", "cities", F.array_sort("months").alias("months"))
    sets = wanted.groupBy("months").agg((F.max(F.size("cities")) + k).alias("depth"))
    parts = sets.select("months", "depth", F.explode("months").alias("month")).join(
        month_parts.select("city", "month", "days", "friendly_days", "rainy_days"), "month")
    stats = parts.groupBy("months", "depth", "city").agg(*[F.sum(c).alias(c) for c in ("days", "friendly_days", "rainy_days")])
    stats = stats.withColumn("friendly", percent_of_days("friendly_days", "days"))
    best_first = Window.partitionBy("months").orderBy(F.desc("friendly"), "city")
    ranked = stats.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= F.col("depth"))
    lists = ranked.groupBy("months").agg(F.sort_array(F.collect_list(F.struct(
        "place", "city", "friendly", percent_of_days("rainy_days", "days").alias("rainy")))).alias("best"))

    own = selection.selection_city_stats(chosen, month_parts).groupBy("selection_id").agg(
        F.max("travel_friendly_percent").alias("best_chosen_percent"))
    unnamed = F.filter("best", lambda b: ~F.array_contains("cities", b["city"]))
    rows = wanted.join(lists, "months").select("selection_id", F.posexplode(F.slice(unnamed, 1, k)).alias("pos", "s"))
    return rows.join(own, "selection_id", "left").select(
        "selection_id", (F.col("pos") + 1).cast("int").alias("rank"), "s.city", F.col("s.friendly").alias("travel_friendly_percent"),
        F.col("s.rainy").alias("rainy_day_percent"), "best_chosen_percent")
