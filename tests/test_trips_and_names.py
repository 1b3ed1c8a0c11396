"""Trip schedules, typed city names, day versions and nearest better places against brute force, on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from almanac.operators import advice, names, nearby, selection, trips, versions
from almanac.plans import selections
from almanac.plans.days import load_combined_days
from almanac.schemas import RAW_DAILY
from tests.helpers import assert_same_rows


def every_schedule(options):
    """The best of all schedules, each tried."""
    cities = sorted({c for c, _, _ in options})
    worth = {(c, m): w for c, m, w in options}
    best = None
    for months in itertools.product(*[[m for m in range(1, 13) if (c, m) in worth] + [13] for c in cities]):
        used = [m for m in months if m < 13]
        if len(used) == len(set(used)):
            total = sum(worth[c, m] for c, m in zip(cities, months) if m < 13)
            key = (-len(used), -total, months)
            best = key if best is None else min(best, key)
    return {(c, m, worth[c, m]) for c, m in zip(cities, best[2]) if m < 13}


def test_best_schedule_equals_trying_all():
    pick = random.Random(5)
    for _ in range(150):
        cities = pick.sample("ABCDEF", pick.randint(1, 4))
        months = pick.sample(range(1, 13), pick.randint(1, 4))
        # Few different values, so that many schedules tie.
        options = [(c, m, pick.choice([0, 5, 10])) for c in cities for m in months if pick.random() < 0.8]
        if options:
            assert set(trips.best_schedule(options)) == every_schedule(options)


def test_trip_schedule_over_tables_and_long_selections(spark):
    pick = random.Random(6)
    worth = {(f"c{i:03d}", m): pick.randint(0, 30) / 10 for i in range(200) for m in (1, 2, 3)}
    percents = spark.createDataFrame([(c, m, w) for (c, m), w in worth.items()], "city string, month int, travel_friendly_percent double")
    rows = [(1, ["c001", "c002", "c001", None], [3, 1, 1, 0]), (2, ["c001"], [1]), (3, ["c005", "nowhere"], [2]), (4, [], [1]),
            (5, [f"c{i:03d}" for i in range(200)], [1, 2, 3]), (6, ["c007", "c008"], [12])]
    chosen = selection.chosen_sets(spark.createDataFrame(rows, "selection_id long, cities array<string>, months array<int>"))
    got = {}
    for r in trips.trip_schedule(chosen, percents).collect():
        got.setdefault(r.selection_id, set()).add((r.city, r.month, round(r.travel_friendly_percent * 10)))
        assert math.isclose(r.total_percent, sum(x[2] for x in got[r.selection_id]) / 10) or len(got[r.selection_id]) < 3
    assert set(got) == {1, 3, 5}
    assert got[1] == every_schedule([(c, m, round(worth[c, m] * 10)) for c in ("c001", "c002") for m in (1, 3)])
    # Of 200 cities for three months, the best three different ones go, so the sum equals that of all triples of the best.
    best = {m: sorted(((-round(w * 10), c) for (c, k), w in worth.items() if k == m))[:3] for m in (1, 2, 3)}
    top = max(-sum(w for w, _ in trio) for trio in itertools.product(*best.values()) if len({c for _, c in trio}) == 3)
    assert sum(w for _, _, w in got[5]) == top


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def means(typed, cities, most=2):
    if typed in cities:
        return typed
    near = min(((edits(typed.strip().lower(), c.strip().lower()), c) for c in cities), default=(most + 1, None))
    return near[1] if near[0] <= most else None


def test_typed_names_equal_comparing_with_every_city(spark):
    cities = ["Valmora", "valmora", "Port Zenbo", "Port Zenba", "É", "ab", " Outer ", "San Téo", "Lanodu"]
    typed = ["Valmora", "VALMORA", "Valmoora", "alora", "port zenb", " Port Zenbo\t", "e", "", "b", "outer", "San Teo", "xyzxyz",
             "nalodu", "Lanodu", "port  zenbi", "x" * 400]
    got = names.match_names(spark.createDataFrame([(t,) for t in [*typed, None, "Valmora"]], "typed string"),
                            spark.createDataFrame([(c,) for c in [*cities, None]], "city string"))
    assert {r.typed: r.match for r in got.collect()} == {t: means(t, cities) for t in typed}
    assert got.count() == len(typed)


def test_import_selections_equals_all_pairs(spark, sf001):
    cities = [r.city for r in load_combined_days(spark, sf001).select("city").distinct().collect()]
    source = spark.read.parquet(f"{sf001}/imported_selections.parquet").collect()
    expected = []
    for r in source:
        typed = [t for t in r.cities if t is not None]
        found = [(t, means(t, cities)) for t in typed]
        expected.append((r.import_id, list(dict.fromkeys(m for _, m in found if m)), list(dict.fromkeys(t for t, m in found if not m)),
                         sorted({m for m in r.months if m and 1 <= m <= 12})))
    got = sorted(tuple(r) for r in selections.import_selections(spark, sf001).collect())
    assert got == sorted(expected)


# Made-up deliveries of one day, in order of landing: a revision, its repeat, a return to the old value and junk.
LANDED = [(1, "2021-1-5", "20.0"), (2, "2021-01-05", "21.0"), (3, "2021-01-05", "21.0"), (4, "2021-01-05", "n/a"),
          (5, "2021-01-05", "20"), (5, "2021-01-05", "20"), (6, "2021-01-05", "20.0"), (7, "2021-01-05", "22.0")]


def landed_rows(spark, rows):
    start = dt.datetime(2021, 1, 6, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(seq, "A", day, high, "1.0", "0.0", "5.0", start + dt.timedelta(hours=seq)) for seq, day, high in rows], RAW_DAILY)


def test_versions_of_a_day(spark):
    got = versions.value_versions(versions.usable_rows(landed_rows(spark, LANDED))).orderBy("version").collect()
    assert [(r.version, r.max_temperature_c, r.ingest_seq) for r in got] == [(1, 20.0, 1), (2, 21.0, 2), (3, 20.0, 5), (4, 22.0, 7)]
    assert [r.valid_to for r in got] == [*[r.valid_from for r in got[1:]], None]


@pytest.mark.parametrize("cuts", [[3], [1, 2, 5], [8]])
def test_versions_loaded_in_parts_equal_one_load(spark, scratch_dir, cuts):
    whole = versions.value_versions(versions.usable_rows(landed_rows(spark, LANDED))).collect()
    path = f"{scratch_dir}/versions"
    for a, b in zip([0, *cuts], [*cuts, len(LANDED)]):
        versions.load_versions(spark, landed_rows(spark, LANDED[a:b]), path)
    versions.load_versions(spark, landed_rows(spark, LANDED), path)  # rows that were loaded before add nothing
    assert_same_rows(versions.read_versions(spark, path).collect(), whole)


def test_nearest_better_place_equals_all_pairs(spark):
    pick = random.Random(7)
    # A dense cluster, places around the world, two at one spot, and a best city far from everything.
    spots = [(f"near{i:03d}", pick.uniform(40, 40.2), pick.uniform(10, 10.2)) for i in range(150)]
    spots += [(f"far{i:02d}", math.degrees(math.asin(pick.uniform(-1, 1))), pick.uniform(-180, 180)) for i in range(60)]
    spots += [("twin1", 40.1, 10.1), ("twin2", 40.1, 10.1), ("best", -85.0, 179.9), ("pole", 90.0, 0.0)]
    share = {(c, m): pick.choice([0.0, 0.0, 10.0, 20.5, 33.3]) for c, _, _ in spots for m in (1, 2)}
    share["best", 1] = 99.9
    percents = spark.createDataFrame([(c, m, p) for (c, m), p in share.items()] + [("unplaced", 1, 100.0), ("twice", 1, 100.0)],
                                     "city string, month int, travel_friendly_percent double")
    locations = spark.createDataFrame([*spots, ("twice", 1.0, 1.0), ("twice", 2.0, 2.0)], "city string, latitude double, longitude double")

    def km(a, b):
        (la, lo), (lb, lp) = ([math.radians(x) for x in p] for p in (a, b))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
        return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))

    place = {c: (x, y) for c, x, y in spots}
    expected = {}
    for (c, m), p in share.items():
        better = [(round(km(place[c], place[o]), 9), o) for (o, k), q in share.items() if k == m and q > p]
        if better:
            expected[c, m] = min(better)[1]
    got = nearby.nearest_better_destination(percents, locations).collect()
    assert {(r.city, r.month): r.alternative for r in got} == expected


def test_later_years_do_not_change_earlier_tests_of_advice(spark):
    rows = [("A", y, m, 10, (y * m) % 7 + (m == y % 12)) for y in range(2018, 2025) for m in (1, 5, 9) if (y + m) % 4]
    partials = spark.createDataFrame(rows, "city string, year int, month int, days long, friendly_days long")
    full = {r.test_year: r for r in advice.recommendation_backtest(partials).collect()}
    for year in range(2019, 2024):
        part = {r.test_year: r for r in advice.recommendation_backtest(partials.where(F.col("year") <= year)).collect()}
        assert part == {y: r for y, r in full.items() if y <= year}
    assert all(r.missed_percent >= 0 for r in full.values())
