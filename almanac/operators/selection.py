"""Saved selections of cities and months, answered all at once.

A selection's chosen cities are the distinct exact names it lists; its chosen months are the distinct
values within 1..12. Its days are the combined days with a chosen city and month, over all years.

Aggregate answers never join day rows to selections. The chosen (city, month) pairs are joined to
per (city, month) partial sums instead, which are at most twelve rows per city, and the answer is
combined from those; only the day-level listing joins the day rows themselves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions import display_date, display_metric, round1
from almanac.operators import climate, ranking

MODES = ("snapshot", "compare_months", "compare_cities")


def chosen_sets(selections: DataFrame) -> DataFrame:
    """Per selection: distinct chosen cities and months, their counts and the answer mode."""
    cities = F.array_distinct(F.filter("cities", lambda c: c.isNotNull()))
    months = F.array_distinct(F.filter("months", lambda m: m.between(1, 12)))
    chosen = selections.select("selection_id", cities.alias("cities"), months.alias("months"))
    n_c, n_m = F.size("cities"), F.size("months")
    mode = (
        F.when((n_c == 0) | (n_m == 0), F.lit(None).cast("string"))
        .when((n_c == 1) & (n_m == 1), F.lit("snapshot"))
        .when(n_c == 1, F.lit("compare_months"))
        .otherwise(F.lit("compare_cities"))
    )
    return chosen.withColumns({"chosen_cities": n_c.cast("int"), "chosen_months": n_m.cast("int"), "mode": mode})


def filter_selection(days: DataFrame, cities: Sequence[str], months: Sequence[int]) -> DataFrame:
    """The days of one interactive selection: chosen cities and chosen months, all years. An empty
    list chooses nothing."""
    return days.where(F.col("city").isin(list(cities)) & F.col("month").isin(list(months)))


def filter_cities(days: DataFrame, cities: Sequence[str]) -> DataFrame:
    """The days of the chosen cities in every month: what the charts of a selection draw, whatever
    months were chosen."""
    return days.where(F.col("city").isin(list(cities)))


def chosen_city_rows(chosen: DataFrame) -> DataFrame:
    """One row per selection and chosen city; months play no part."""
    return chosen.where(F.size("months") > 0).select("selection_id", F.explode("cities").alias("city"))


def selection_annual_profile(chosen: DataFrame, month_parts: DataFrame) -> DataFrame:
    """Per selection, the typical year of each chosen city over all months (the charts ignore the
    month choice)."""
    stats = climate.with_metrics(chosen_city_rows(chosen).join(month_parts, "city"))
    return stats.select(
        "selection_id", "city", "month", "average_temperature_c", "total_precipitation_mm",
        F.col("friendly_days").alias("travel_friendly_days"), F.col("days").alias("total_days"),
        "travel_friendly_percent",
    )


def selection_average_monthly_precipitation(chosen: DataFrame, month_parts: DataFrame) -> DataFrame:
    """Per selection, each chosen city's mean of yearly precipitation totals per calendar month, one
    decimal (the rain chart of the selection)."""
    rows = chosen_city_rows(chosen).join(month_parts, "city")
    return rows.select("selection_id", "city", "month",
                       round1(climate.mean_yearly_precipitation()).alias("average_monthly_precipitation_mm"))


def chosen_pairs(chosen: DataFrame) -> DataFrame:
    """One row per selection and chosen (city, month), carrying the mode."""
    return (
        chosen.select("selection_id", "mode", F.explode("cities").alias("city"), "months")
        .select("selection_id", "mode", "city", F.explode("months").alias("month"))
    )


def month_partials(partials: DataFrame) -> DataFrame:
    """Partials per (city, month) over all years, with the number of years that hold rows."""
    return climate.combine_partials(partials, ("city", "month"), count_rows_as="years")


def selection_modes(chosen: DataFrame, month_parts: DataFrame) -> DataFrame:
    """Each selection's chosen counts, mode, matched day count and whether it can be answered."""
    matched = (
        chosen_pairs(chosen).join(month_parts.select("city", "month", "days"), ["city", "month"])
        .groupBy("selection_id").agg(F.sum("days").alias("matched_days"))
    )
    return (
        chosen.join(matched, "selection_id", "left")
        .select("selection_id", "chosen_cities", "chosen_months", "mode",
                F.coalesce("matched_days", F.lit(0)).cast("long").alias("matched_days"))
        .withColumn("answerable", F.col("mode").isNotNull() & (F.col("matched_days") > 0))
    )


def selection_detail_rows(chosen: DataFrame, days: DataFrame, labels: Mapping[str, str] | None = None) -> DataFrame:
    """Every matching day row of every selection, as the dashboard table lists it. ``labels`` gives columns
    the headings to show instead of their names."""
    pairs = chosen_pairs(chosen).select("selection_id", "city", "month")
    rows = pairs.join(days, ["city", "month"]).select(
        "selection_id", display_date("date").alias("date_text"), "city",
        "max_temperature_c", "min_temperature_c", "average_temperature_c",
        "precipitation_mm", "max_wind_speed_kmh",
    )
    return rows.withColumnsRenamed(dict(labels or {}))


def _pair_partials(chosen: DataFrame, month_parts: DataFrame) -> DataFrame:
    return chosen_pairs(chosen).join(month_parts, ["city", "month"])


def selection_city_stats(chosen: DataFrame, month_parts: DataFrame) -> DataFrame:
    """Per selection and chosen city with days: figures over the chosen months only."""
    combined = climate.combine_partials(_pair_partials(chosen, month_parts), ("selection_id", "mode", "city"))
    return climate.with_metrics(combined)


def selection_city_comparison(chosen: DataFrame, month_parts: DataFrame) -> DataFrame:
    return climate.city_comparison_of(selection_city_stats(chosen, month_parts), ("selection_id", "city"))


def selection_month_stats(chosen: DataFrame, month_parts: DataFrame) -> DataFrame:
    """Per selection, chosen city and chosen month with days: that pair's figures over all years."""
    stats = climate.with_metrics(_pair_partials(chosen, month_parts))
    return stats.withColumn("_yearly_precipitation", climate.mean_yearly_precipitation())


def selection_monthly_summary(chosen: DataFrame, month_parts: DataFrame) -> DataFrame:
    return climate.monthly_summary_of(selection_month_stats(chosen, month_parts),
                                      keys=("selection_id", "city", "month"))


def _finding(name: str, city: Column, month: Column, value: Column) -> Column:
    return F.struct(F.lit(name).alias("finding"), city.cast("string").alias("city"),
                    month.cast("int").alias("month"), value.cast("double").alias("value"))


def recommend(chosen: DataFrame, month_parts: DataFrame) -> DataFrame:
    """The answer to every selection, chosen by the counts of cities and months chosen.

    ``snapshot`` (one city, one month): typical conditions. ``compare_months`` (one city, more
    months): best, driest, warmest and rainiest month. ``compare_cities`` (more cities): friendliest,
    driest, most stable and warmest city, over the chosen months. Selections with nothing chosen or
    no matching day give no rows. A most-stable finding without a winner has NULL city and value.

    One linear plan for all modes: the per (selection, city, month) figures are combined per
    (selection, city), keeping each city's month winners and its one-month snapshot, then per
    selection, keeping the city winners; each selection's findings are picked by its mode.
    """
    month_stats = selection_month_stats(chosen, month_parts)
    month_winners = [
        ranking.winner_agg(metric, highest, "month", ["month", metric]).alias(name)
        for name, (metric, highest) in ranking.MONTH_FINDINGS.items()
    ]
    snapshot = F.min_by(F.struct(
        "month", "average_temperature_c", "travel_friendly_percent", "rainy_day_percent",
        F.col("_yearly_precipitation").alias("average_precipitation_mm"),
    ), "month").alias("_snapshot")
    sums = [F.sum(c).alias(c) for c in climate.SUM_COLUMNS]
    sums += [F.min(c).alias(c) for c in climate.MIN_COLUMNS] + [F.max(c).alias(c) for c in climate.MAX_COLUMNS]
    per_city = climate.with_metrics(
        month_stats.groupBy("selection_id", "mode", "city").agg(*sums, *month_winners, snapshot))

    city_winners = [
        ranking.winner_agg(metric, highest, "city", ["city", metric]).alias(name)
        for name, (metric, highest) in ranking.CITY_FINDINGS.items()
    ]
    only_city = F.min_by(F.struct("city", "_snapshot", *ranking.MONTH_FINDINGS), "city").alias("_one")
    per_selection = per_city.groupBy("selection_id", "mode").agg(*city_winners, only_city)

    one = F.col("_one")
    snapshot_findings = F.array(*[
        _finding(name, one["city"], one["_snapshot"]["month"], one["_snapshot"][name])
        for name in ("average_temperature_c", "travel_friendly_percent", "rainy_day_percent", "average_precipitation_mm")
    ])
    month_findings = F.array(*[
        _finding(name, one["city"], one[name]["month"], one[name][metric])
        for name, (metric, _) in ranking.MONTH_FINDINGS.items()
    ])
    city_findings = F.array(*[
        _finding(name, F.col(name)["city"], F.lit(None), F.col(name)[metric])
        for name, (metric, _) in ranking.CITY_FINDINGS.items()
    ])
    findings = (
        F.when(F.col("mode") == "snapshot", snapshot_findings)
        .when(F.col("mode") == "compare_months", month_findings)
        .otherwise(city_findings)
    )
    return per_selection.select("selection_id", "mode", F.explode(findings).alias("f")).select(
        "selection_id", "mode", "f.finding", "f.city", "f.month", "f.value")


def unmatched_selection_cities(chosen: DataFrame, days: DataFrame) -> DataFrame:
    """Chosen city names that match no city of the combined days exactly; months play no part."""
    names = chosen.select("selection_id", F.explode("cities").alias("city"))
    return names.join(days.select("city").distinct(), "city", "left_anti").select("selection_id", "city")


# finding -> how its value is shown
_DISPLAY_KIND = {
    "average_temperature_c": "celsius", "travel_friendly_percent": "percent", "rainy_day_percent": "percent",
    "average_precipitation_mm": "mm", "best_month": "percent", "driest_month": "percent",
    "warmest_month": "celsius", "rainiest_month": "percent", "most_travel_friendly_city": "percent",
    "driest_city": "percent", "most_stable_city": "celsius", "warmest_city": "celsius",
}


def with_display_value(findings: DataFrame) -> DataFrame:
    """Adds ``display_value``, the text a dashboard shows for each finding: percentages with no
    decimals (rounded again, halves to even), degrees and millimetres with one, plus the unit."""
    shown = F.lit(None).cast("string")
    for finding, kind in _DISPLAY_KIND.items():
        shown = F.when(F.col("finding") == finding, display_metric("value", kind)).otherwise(shown)
    return findings.withColumn("display_value", F.when(F.col("value").isNotNull(), shown))
