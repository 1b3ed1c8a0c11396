"""Jobs answering the table of saved selections against the combined days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import advice, climate, names, selection, trips
from almanac.plans.days import load_combined_days, load_partials
from almanac.sources.tables import read_table


def _chosen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.chosen_sets(read_table(spark, tables_dir, "selections"))


def _month_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.month_partials(load_partials(spark, tables_dir))


def selection_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each selection's chosen counts, answer mode and matched day count."""
    return selection.selection_modes(_chosen(spark, tables_dir), _month_parts(spark, tables_dir))


def selection_detail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day-level table under every selection."""
    return selection.selection_detail_rows(_chosen(spark, tables_dir), load_combined_days(spark, tables_dir))


def selection_city_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen destinations of every selection compared over the chosen months."""
    return selection.selection_city_comparison(_chosen(spark, tables_dir), _month_parts(spark, tables_dir))


def selection_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly summary of each chosen destination and chosen month, per selection."""
    return selection.selection_monthly_summary(_chosen(spark, tables_dir), _month_parts(spark, tables_dir))


def selection_annual_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The temperature and comfort chart data of every selection: its cities' typical year."""
    return selection.selection_annual_profile(_chosen(spark, tables_dir), _month_parts(spark, tables_dir))


def selection_average_monthly_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rain chart data of every selection: its cities' mean monthly precipitation."""
    return selection.selection_average_monthly_precipitation(_chosen(spark, tables_dir),
                                                             _month_parts(spark, tables_dir))


def recommend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical conditions, best months or best destinations for every saved selection."""
    return selection.recommend(_chosen(spark, tables_dir), _month_parts(spark, tables_dir))


def recommend_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every selection's findings with the text a dashboard shows for each value."""
    return selection.with_display_value(recommend(spark, tables_dir))


def unmatched_selection_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen destinations that have no data at all."""
    return selection.unmatched_selection_cities(_chosen(spark, tables_dir), load_combined_days(spark, tables_dir))


def selection_findings_for_added_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answers to the selections that name a city added on request."""
    chosen = _chosen(spark, tables_dir)
    added = read_table(spark, tables_dir, "added_daily").select("city").distinct()
    naming = chosen.select("selection_id", F.explode("cities").alias("city")).join(added, "city", "left_semi")
    return selection.recommend(chosen.join(naming, "selection_id", "left_semi"), _month_parts(spark, tables_dir))


def trip_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A trip for every selection: which chosen city to visit in which chosen month."""
    return trips.trip_schedule(_chosen(spark, tables_dir), climate.month_stats(load_partials(spark, tables_dir)))


def import_selections(spark: SparkSession, tables_dir: str, max_edits: int = 2) -> DataFrame:
    """Selections typed elsewhere, with every city matched to the destination it means."""
    return names.import_selections(read_table(spark, tables_dir, "imported_selections"),
                                   load_combined_days(spark, tables_dir).select("city"), max_edits)


def suggest_destinations(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For every selection, the destinations it doesn't name that suit its months best."""
    return advice.suggest_destinations(_chosen(spark, tables_dir), _month_parts(spark, tables_dir), k)
