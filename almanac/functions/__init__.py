"""Scalar column expressions shared by every operator."""

from almanac.functions.scalar import (
    EXACT,
    beyond_exact,
    city_slug,
    count_true,
    display_date,
    display_metric,
    exact,
    exact_mean,
    exact_sum,
    labels_lookup,
    parse_day,
    parse_measure,
    percent_of_days,
    round1,
    sample_std_from_tenths,
    tenths,
    with_computed_once,
)

__all__ = [
    "EXACT",
    "beyond_exact",
    "city_slug",
    "count_true",
    "display_date",
    "display_metric",
    "exact",
    "exact_mean",
    "exact_sum",
    "labels_lookup",
    "parse_day",
    "parse_measure",
    "percent_of_days",
    "round1",
    "sample_std_from_tenths",
    "tenths",
    "with_computed_once",
]
