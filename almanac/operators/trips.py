"""Planning a trip: which of the chosen cities to visit in which of the chosen months.

A schedule gives each visited city one month and uses no month twice, so it visits twelve cities at most. For every
month only the twelve best cities can matter: if a schedule used another one, one of the twelve would be free and at
least as good. That bounds what is planned for one selection, however many cities it lists.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONTHS = 12
#: One more visit outweighs every sum of shares, which is at most twelve times a thousand tenths.
_VISIT = 1 << 20


def best_schedule(options: Iterable[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The best schedule from options ``(city, month, worth)``, as the options taken.

    It visits the most cities, and among such schedules has the highest total worth. On ties the first city in
    code-point order gets the smallest month it can, then the next city; going unvisited comes last. Solved over sets
    of used months: ``best[i][used]`` is the most that the cities from the i-th on can add.
    """
    by_city: dict[str, list[tuple[int, int]]] = {}
    for city, month, worth in sorted(options):
        by_city.setdefault(city, []).append((month, worth))
    months = sorted({month for own in by_city.values() for month, _ in own})
    bits = {month: 1 << i for i, month in enumerate(months)}
    sets = np.arange(1 << len(months))
    free = {month: sets[sets & bit == 0] for month, bit in bits.items()}

    best = [np.zeros(len(sets), np.int64)]
    for own in reversed(by_city.values()):
        later, now = best[-1], best[-1].copy()
        for month, worth in own:
            now[free[month]] = np.maximum(now[free[month]], later[free[month] | bits[month]] + _VISIT + worth)
        best.append(now)
    best.reverse()

    used, taken = 0, []
    for i, (city, own) in enumerate(by_city.items()):
        for month, worth in own:
            bit = bits[month]
            if not used & bit and best[i + 1][used | bit] + _VISIT + worth == best[i][used]:
                taken.append((city, month, worth))
                used |= bit
                break
    return taken


def trip_schedule(chosen: DataFrame, month_percents: DataFrame) -> DataFrame:
    """The best schedule of every selection with two or more chosen cities, one row per visited city.

    ``month_percents`` has the ``travel_friendly_percent`` of every (city, month) with days; a city can't be visited
    in another month. ``total_percent`` is the schedule's sum. Shares are added as whole tenths, so sums tie exactly.
    """
    pairs = chosen.where(F.size("cities") >= 2).select("selection_id", F.explode("cities").alias("city"), "months")
    pairs = pairs.select("selection_id", "city", F.explode("months").alias("month"))
    worth = F.round(F.col("travel_friendly_percent") * 10).cast("int").alias("worth")
    options = pairs.join(month_percents.select("city", "month", worth), ["city", "month"])
    best_first = Window.partitionBy("selection_id", "month").orderBy(F.desc("worth"), "city")
    options = options.withColumn("_rank", F.row_number().over(best_first)).where(F.col("_rank") <= MONTHS)

    @F.pandas_udf("array<struct<city: string, month: int, worth: int>>")
    def plan(lists: pd.Series) -> pd.Series:
        return pd.Series([
            [{"city": c, "month": m, "worth": w} for c, m, w in
             best_schedule((o["city"], int(o["month"]), int(o["worth"])) for o in own)] for own in lists])

    plans = options.groupBy("selection_id").agg(
        F.collect_list(F.struct("city", "month", "worth")).alias("options")).select("selection_id", plan("options").alias("plan"))
    total = F.aggregate("plan", F.lit(0), lambda acc, visit: acc + visit["worth"])
    return plans.select("selection_id", (total / 10.0).alias("total_percent"), F.explode("plan").alias("v")).select(
        "selection_id", "v.city", "v.month", (F.col("v.worth") / 10.0).alias("travel_friendly_percent"), "total_percent")
