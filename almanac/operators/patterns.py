"""Climate patterns over the combined days: anomalies, streaks, best trip windows, trends, similar
destinations, climate types, a rain-probability model and estimates for missing days.

Per-city windows run only on tables with at most one row per city and calendar day (or month), so
their partitions are bounded by the length of the calendar, not by how many rows a city has.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.config import ENGLISH_MONTH_NAMES
from almanac.functions import (
    beyond_exact,
    count_true,
    exact,
    exact_mean,
    labels_lookup,
    percent_of_days,
    round1,
    sample_std_from_tenths,
    tenths,
)
from almanac.operators import climate
from almanac.sources.tables import run_dir


def anomaly_days(days: DataFrame, min_rows: int = 30, threshold: float = 3.0) -> DataFrame:
    """Day rows whose average lies more than ``threshold`` sample deviations from the mean of their
    city and calendar month (groups with at least ``min_rows`` rows and a positive deviation).

    The per-group statistics are a small table joined back to the day rows on (city, month).
    """
    t, far = tenths("average_temperature_c"), beyond_exact("average_temperature_c")
    stats = (
        days.groupBy("city", "month")
        .agg(F.count("*").alias("n"), F.sum(exact("average_temperature_c")).alias("s"),
             F.sum(t).alias("ts"), F.sum(t * t).alias("tq"), F.sum(far).alias("fs"), F.sum(far * far).alias("fq"))
        .where(F.col("n") >= min_rows)
        .select("city", "month",
                exact_mean(F.col("s").cast("decimal(28,6)"), "n").alias("mean"),
                (F.col("fs") / F.col("n")).alias("mean_rest"),
                sample_std_from_tenths("n", "ts", "tq", "fs", "fq").alias("std"))
        .where(F.col("std") > 0)
    )
    deviation = (exact("average_temperature_c") - F.col("mean")).cast("double") + (far - F.col("mean_rest"))
    joined = days.select("city", "month", "date", "average_temperature_c").join(stats, ["city", "month"])
    return joined.where(F.abs(deviation) > threshold * F.col("std")).select(
        "city", "date", "average_temperature_c", (F.col("mean").cast("double") + F.col("mean_rest")).alias("month_mean_c"),
        (deviation / F.col("std")).alias("z_score"),
    )


def longest_friendly_streak(days: DataFrame) -> DataFrame:
    """Per city, the longest run of consecutive friendly dates (all of a date's rows friendly), the
    earliest such run on ties; 0 and NULL dates for a city with none.

    Runs are numbered over every date of a city (friendly and not, each within its own kind), so the
    cities without a friendly date come out of the same single pass as the others.
    """
    per_date = days.groupBy("city", "date").agg(F.min(F.col("is_travel_friendly_day").cast("int")).alias("ok"))
    order = Window.partitionBy("city", "ok").orderBy("date")
    islands = per_date.withColumn("_island", F.date_sub("date", F.row_number().over(order).cast("int")))
    runs = islands.groupBy("city", "ok", "_island").agg(
        F.count("*").cast("int").alias("n"), F.min("date").alias("s"), F.max("date").alias("e"))
    friendly = F.col("ok") == 1
    scored = runs.select(
        "city",
        F.when(friendly, F.col("n")).otherwise(F.lit(0)).alias("n"),
        F.when(friendly, F.col("s")).alias("s"),
        F.when(friendly, F.col("e")).alias("e"),
    )
    best = scored.groupBy("city").agg(F.min_by(F.struct("n", "s", "e"), F.struct(-F.col("n"), F.col("s"))).alias("b"))
    return best.select("city", F.col("b.n").alias("streak_days"), F.col("b.s").alias("streak_start"),
                       F.col("b.e").alias("streak_end"))


def friendly_window_search(days: DataFrame, lengths: Sequence[int] = (7, 14)) -> DataFrame:
    """Per city and trip length, the run of consecutive days of year (wrapping past 366) with the
    highest travel-friendly share over all years; ties go to the earliest start.

    Rows are first counted per (city, day of year), at most 366 rows per city; each count then
    contributes to the ``length`` window starts that cover it.
    """
    per_day = days.groupBy("city", F.dayofyear("date").alias("doy")).agg(
        F.count("*").alias("rows"), count_true("is_travel_friendly_day").alias("friendly"))
    lengths_col = F.array(*[F.lit(int(n)) for n in lengths])
    spread = (
        per_day.select("city", "doy", "rows", "friendly", F.explode(lengths_col).alias("length"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("length") - 1)).alias("k"))
        .withColumn("start", F.pmod(F.col("doy") - F.col("k") - 1, F.lit(366)) + 1)
    )
    windows = spread.groupBy("city", "length", "start").agg(
        F.sum("rows").alias("rows"), F.sum("friendly").alias("friendly"))
    scored = windows.withColumn("share_percent", percent_of_days("friendly", "rows"))
    best = scored.groupBy("city", "length").agg(
        F.min_by(F.struct("start", "share_percent", "rows"), F.struct(-F.col("share_percent"), F.col("start"))).alias("b"))
    return best.select("city", F.col("length").cast("int").alias("length"), F.col("b.start").cast("int").alias("best_start"),
                       "b.share_percent", F.col("b.rows").cast("long").alias("rows"))


def temperature_trend(partials: DataFrame, base_year: int = 2021, min_months: int = 24) -> DataFrame:
    """Per city, the least-squares slope (degrees per year) of monthly mean anomalies against time.

    An anomaly is a year-month's mean minus the city's mean for that calendar month over all years;
    time is ``(year - base_year) + (month - 1) / 12``. Cities with fewer than ``min_months`` year-months
    are left out. Everything runs on the per (city, year, month) rollup.
    """
    mean = exact_mean(F.col("temperature_sum").cast("decimal(28,6)"), "days")
    rest = F.col("temperature_rest") / F.col("days")
    ym = partials.select("city", "year", "month", mean.alias("m"), rest.alias("m_rest"))
    profile = climate.combine_partials(partials, ("city", "month")).select(
        "city", "month", mean.alias("p"), rest.alias("p_rest"))
    points = ym.join(profile, ["city", "month"]).select(
        "city",
        ((F.col("year") - base_year) + (F.col("month") - 1) / 12.0).alias("t"),
        ((F.col("m") - F.col("p")).cast("double") + (F.col("m_rest") - F.col("p_rest"))).alias("a"),
    )
    sums = points.groupBy("city").agg(
        F.count("*").alias("n"), F.sum("t").alias("st"), F.sum("a").alias("sa"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("a")).alias("sta"))
    n = F.col("n").cast("double")
    slope = (n * F.col("sta") - F.col("st") * F.col("sa")) / (n * F.col("stt") - F.col("st") * F.col("st"))
    return sums.where(F.col("n") >= min_months).select(
        "city", F.col("n").cast("int").alias("months_used"), slope.alias("slope_c_per_year"))


def monthly_profiles(partials: DataFrame) -> DataFrame:
    """Cities with rows in all twelve months, with their 12 mean temperatures (month order)."""
    means = climate.annual_profile(partials).select("city", "month", "average_temperature_c")
    return (
        means.groupBy("city")
        .agg(F.count("*").alias("_months"),
             F.sort_array(F.collect_list(F.struct("month", "average_temperature_c"))).alias("_p"))
        .where(F.col("_months") == 12)
        .select("city", F.transform("_p", lambda x: x["average_temperature_c"]).alias("profile"))
    )


def _projection(profile: Column, k: int) -> Column:
    """Coordinate of a 12-value profile on the k-th of three orthonormal directions: the flat level,
    and the cosine and sine of the annual cycle. Distances between these coordinates are lower
    bounds of the distances between the profiles."""
    if k == 0:
        weights = [1 / math.sqrt(12)] * 12
    else:
        trig = math.cos if k == 1 else math.sin
        weights = [trig(2 * math.pi * m / 12) / math.sqrt(6) for m in range(12)]
    return sum((profile[m] * w for m, w in enumerate(weights)), F.lit(0.0))


#: Most points that a cell of the first grid may hold.
MOST_IN_CELL = 64


def similar_destinations(partials: DataFrame, neighbours: int = 3, initial_cell: float | None = None,
                         max_rounds: int = 60) -> DataFrame:
    """For every city with a full year, the ``neighbours`` cities with the closest monthly mean
    temperature profiles (Euclidean distance), nearest first, ties to the first name. Distances
    rank at nine decimals, so rounding noise in the doubles cannot break a tie.

    Exact without comparing all pairs. Cities with identical profiles become one point carrying its
    first ``neighbours + 1`` names (a per-profile top-k, limited before the shuffle), so a crowd of
    identical profiles costs no more than one city. Points are placed in a grid over three
    orthonormal projections of their profiles and compared only with points in the 27 surrounding
    cells. The first cell width, unless given, puts about one point in each cell, and is halved until no
    cell is crowded, so points in dense places settle among few others. A point's answer
    is final once its ``neighbours``-th nearest name is within the cell width (anything outside the
    surrounding cells is farther than that) or it has seen every other point; the rest go to the
    next round with the cell width doubled. Settled answers are appended to a table in the shared
    folder and the unsettled points are checkpointed there, so lineage does not grow with the
    rounds. A city's answer merges the other names of its own point (distance 0) with its point's
    nearest names elsewhere.
    """
    k = neighbours
    spark = partials.sparkSession
    answers = f"{run_dir(spark, 'similar_destinations')}/answers"
    profiles = monthly_profiles(partials)
    by_name = Window.partitionBy("profile").orderBy("city")
    first_names = profiles.withColumn("_r", F.row_number().over(by_name)).where(F.col("_r") <= k + 1)
    points = (
        first_names.groupBy("profile").agg(F.sort_array(F.collect_list("city")).alias("names"))
        .select(F.col("names")[0].alias("point"), "names", "profile",
                *[_projection(F.col("profile"), j).alias(f"p{j}") for j in range(3)])
        .checkpoint()
    )
    # Most points lie between these quantiles, so a few extreme cities don't widen everybody's cells.
    spread = points.agg(F.count("*").alias("n"), *[
        (F.percentile_approx(f"p{j}", 0.95) - F.percentile_approx(f"p{j}", 0.05)).alias(f"r{j}") for j in range(3)]).first()
    total = spread["n"]
    if initial_cell is None:
        # About one point per cell of the first grid: the widest spread over the cube root of the
        # number of points.
        widest = max((spread[f"r{j}"] or 0.0) for j in range(3))
        initial_cell = max(widest / max(total, 1) ** (1 / 3), 1e-6)
        while total > MOST_IN_CELL and initial_cell > 1e-6:
            crowd = points.groupBy(*[F.floor(F.col(f"p{j}") / initial_cell) for j in range(3)]).count()
            if crowd.agg(F.max("count")).first()[0] <= MOST_IN_CELL:
                break
            initial_cell /= 2

    answer_schema = "point string, neighbour string, distance double"
    spark.createDataFrame([], answer_schema).write.mode("append").parquet(answers)
    pending = points.select("point")
    width = float(initial_cell)
    offsets = F.array(*[
        F.struct(F.lit(a).alias("d0"), F.lit(b).alias("d1"), F.lit(c).alias("d2"))
        for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)
    ])
    distance = F.sqrt(F.aggregate(
        F.zip_with(F.col("a.profile"), F.col("b.profile"), lambda x, y: (x - y) * (x - y)),
        F.lit(0.0), lambda acc, v: acc + v))
    for _ in range(max_rounds if total > 1 else 0):
        cells = points.select("point", "names", "profile", *[F.floor(F.col(f"p{j}") / width).alias(f"c{j}") for j in range(3)])
        probes = (
            cells.join(pending, "point", "left_semi")
            .select("point", "profile", *[f"c{j}" for j in range(3)], F.explode(offsets).alias("o"))
            .select("point", "profile", *[(F.col(f"c{j}") + F.col(f"o.d{j}")).alias(f"c{j}") for j in range(3)])
        )
        pairs = probes.alias("a").join(
            cells.alias("b"), [F.col(f"a.c{j}") == F.col(f"b.c{j}") for j in range(3)]
        ).where(F.col("a.point") != F.col("b.point")).select(
            F.col("a.point").alias("point"), F.col("b.names").alias("names"), distance.alias("distance"))
        # Points are counted before their names are listed: one point may carry several names.
        counted = pairs.withColumn("seen", F.count("*").over(Window.partitionBy("point")))
        named = counted.select("point", "distance", "seen", F.explode(F.slice("names", 1, k)).alias("neighbour"))
        ranked = (
            named.withColumn("rank", F.row_number().over(
                Window.partitionBy("point").orderBy(F.round("distance", 9), "neighbour")))
            .where(F.col("rank") <= k)
        )
        last = ranked.groupBy("point").agg(F.max("distance").alias("d"), F.max("rank").alias("r"),
                                           F.max("seen").alias("seen"))
        done = last.where(((F.col("r") == k) & (F.col("d") <= width * (1 - 1e-9))) | (F.col("seen") == total - 1))
        ranked.join(done.select("point"), "point", "left_semi").select(
            "point", "neighbour", "distance").write.mode("append").parquet(answers)
        settled = spark.read.schema(answer_schema).parquet(answers).select("point").distinct()
        pending = points.select("point").join(settled, "point", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        width *= 2
    else:
        if total > 1:
            raise RuntimeError(f"some cities have no settled neighbours after {max_rounds} rounds")

    elsewhere = spark.read.schema(answer_schema).parquet(answers)
    nearest = elsewhere.groupBy("point").agg(
        F.collect_list(F.struct(F.col("neighbour").alias("name"), "distance")).alias("others"))
    cities = profiles.join(points.select("profile", "point", "names"), "profile")
    same = F.transform(F.filter("names", lambda n: n != F.col("city")),
                       lambda n: F.struct(n.alias("name"), F.lit(0.0).alias("distance")))
    candidates = F.concat(same, F.coalesce(F.col("others"), F.array().cast(
        "array<struct<name:string,distance:double>>")))

    def closer(x, y):
        dx, dy = F.round(x["distance"], 9), F.round(y["distance"], 9)
        return (F.when(dx < dy, -1).when(dx > dy, 1)
                .when(x["name"] < y["name"], -1).when(x["name"] > y["name"], 1).otherwise(0))

    best = F.slice(F.array_sort(candidates, closer), 1, k)
    return (
        cities.join(nearest, "point", "left")
        .select("city", F.posexplode(best).alias("pos", "n"))
        .select("city", (F.col("pos") + 1).cast("int").alias("rank"), F.col("n.name").alias("neighbour"),
                F.col("n.distance").alias("distance"))
    )


def climate_clusters(partials: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Groups cities with a full year into ``k`` climate types by k-means over their standardised
    monthly profiles of mean temperature, mean yearly precipitation and travel-friendly share. With
    fewer distinct profiles than ``k`` there are as many types as profiles."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler
    from pyspark.ml.functions import array_to_vector

    months = climate.month_stats(partials).groupBy("city").agg(F.sort_array(F.collect_list(F.struct(
        "month", "average_temperature_c", F.col("_yearly_precipitation").alias("precipitation"),
        "travel_friendly_percent"))).alias("months")).where(F.size("months") == 12)
    profile = F.flatten(F.transform("months", lambda m: F.array(
        m["average_temperature_c"], m["precipitation"], m["travel_friendly_percent"])))
    summary = climate.city_stats(partials).select(
        "city", F.col("average_temperature_c").alias("annual_mean_temperature_c"),
        F.col("total_precipitation_mm"), "travel_friendly_percent")
    # Stored once: the scaler, the clustering and the result all read it.
    cities = months.select("city", profile.alias("profile")).join(summary, "city")
    path = f"{run_dir(cities.sparkSession, 'climate_clusters')}/profiles"
    cities.write.parquet(path)
    cities = cities.sparkSession.read.schema(cities.schema).parquet(path)
    kinds = cities.select("profile").distinct().limit(k).count()
    if kinds > 1:
        raw = cities.withColumn("raw", array_to_vector("profile"))
        scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
        scaled = scaler.fit(raw).transform(raw)
        cities = KMeans(k=kinds, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled).transform(scaled)
    else:
        cities = cities.withColumn("cluster", F.lit(0))
    return cities.select("city", F.col("cluster").cast("int").alias("cluster"), "annual_mean_temperature_c",
                         "total_precipitation_mm", "travel_friendly_percent")


def rain_probability_model(days: DataFrame, half_window: int = 7, prior_strength: float = 10.0) -> DataFrame:
    """Per city and day of year (1..366), the probability of a rainy day.

    Rainy and total rows are counted per (city, day of year), pooled over the ``2 * half_window + 1``
    surrounding days of year (wrapping), and shrunk towards the city's overall rainy share with
    ``prior_strength`` pseudo-days. Days of year without any rows in reach get the city's share.

    One pass over the days: the per (city, day of year) counts (at most 366 rows per city) carry the
    city's share through a per-city window, and each count row spreads to its neighbouring days; a
    city's first row also lays down the empty calendar, so every day of year appears.
    """
    per_day = days.groupBy("city", F.dayofyear("date").alias("doy")).agg(
        F.count("*").alias("rows"), count_true("is_rainy_day").alias("rainy"))
    city = Window.partitionBy("city")
    shared = per_day.withColumns({
        "base_rate": F.sum("rainy").over(city) / F.sum("rows").over(city),
        "_first": F.col("doy") == F.min("doy").over(city),
    })
    spread = F.transform(F.sequence(F.lit(-half_window), F.lit(half_window)), lambda k: F.struct(
        (F.pmod(F.col("doy") + k - 1, F.lit(366)) + 1).alias("day"), F.col("rows").alias("n"), F.col("rainy").alias("r")))
    calendar = F.transform(F.sequence(F.lit(1), F.lit(366)), lambda d: F.struct(
        d.alias("day"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("r")))
    contributions = F.when(F.col("_first"), F.concat(spread, calendar)).otherwise(spread)
    pooled = (
        shared.select("city", "base_rate", F.explode(contributions).alias("c"))
        .groupBy("city", F.col("c.day").alias("day_of_year"))
        .agg(F.sum("c.n").alias("n"), F.sum("c.r").alias("r"), F.max("base_rate").alias("base_rate"))
    )
    probability = (F.col("r") + prior_strength * F.col("base_rate")) / (F.col("n") + prior_strength)
    return pooled.select("city", F.col("day_of_year").cast("int").alias("day_of_year"),
                         F.col("r").cast("long").alias("rainy_days"), F.col("n").cast("long").alias("days"),
                         probability.alias("probability"))


def score_rain_probability(model: DataFrame, dates: DataFrame) -> DataFrame:
    """Attaches the model's probability to ``(city, date)`` rows, including dates beyond the data."""
    return dates.withColumn("day_of_year", F.dayofyear("date")).join(
        model.select("city", "day_of_year", "probability"), ["city", "day_of_year"], "left").drop("day_of_year")


def next_year_dates(days: DataFrame) -> DataFrame:
    """Every calendar day of the year after each city's last year with data: dates to score."""
    last = days.groupBy("city").agg((F.max("year") + 1).alias("y"))
    start = F.make_date(F.col("y"), F.lit(1), F.lit(1))
    end = F.make_date(F.col("y"), F.lit(12), F.lit(31))
    return last.select("city", F.explode(F.sequence(start, end)).alias("date"))


def fill_missing_days(days: DataFrame, month_labels: Sequence[str] = ENGLISH_MONTH_NAMES) -> DataFrame:
    """Estimated rows for the days missing inside each city's history.

    Temperatures and wind are interpolated linearly between the last day before the gap and the first day
    after it (a day with several rows counts as their mean). Rain doesn't change gradually: a missing day
    takes the precipitation of one of the city's stored days of the same calendar month, picked by a hash,
    so rainy days stay as frequent and monthly totals as large as usual. Derived columns follow the processed
    table's rules. One row per missing (city, date), flagged ``estimated``.
    """
    measures = ("max_temperature_c", "min_temperature_c", "precipitation_mm", "max_wind_speed_kmh")
    per_date = days.groupBy("city", "date").agg(*[F.avg(m).alias(m) for m in measures])
    order = Window.partitionBy("city").orderBy("date")
    edges = per_date.select(
        "city", "date", *measures,
        F.lead("date").over(order).alias("next_date"),
        *[F.lead(m).over(order).alias(f"next_{m}") for m in measures],
    ).where(F.datediff("next_date", "date") > 1)
    span = F.datediff("next_date", "date")
    filled = edges.select(
        "*", F.explode(F.sequence(F.lit(1), span - 1)).alias("k")
    ).select(
        "city", F.date_add("date", F.col("k").cast("int")).alias("date"),
        *[round1(F.col(m) + (F.col(f"next_{m}") - F.col(m)) * F.col("k") / span).alias(m) for m in measures],
    )
    # A city has at most one entry per calendar day here.
    usual = per_date.groupBy("city", F.month("date").alias("_month")).agg(
        F.sort_array(F.collect_list(F.struct("date", "precipitation_mm"))).alias("_usual"))
    picked = F.get("_usual", F.pmod(F.xxhash64("city", "date"), F.size("_usual")).cast("int"))["precipitation_mm"]
    filled = (filled.withColumn("_month", F.month("date")).join(usual, ["city", "_month"], "left")
              .withColumn("precipitation_mm", F.coalesce(round1(picked), F.col("precipitation_mm"))))
    return filled.select(
        "date", *measures, "city",
        round1((F.col("max_temperature_c") + F.col("min_temperature_c")) / 2.0).alias("average_temperature_c"),
        round1(F.col("max_temperature_c") - F.col("min_temperature_c")).alias("temperature_range_c"),
        F.year("date").alias("year"), F.month("date").alias("month"),
        labels_lookup(F.month("date"), month_labels).alias("month_name"),
        (F.col("precipitation_mm") > 0).alias("is_rainy_day"),
        F.lit(True).alias("estimated"),
    )
