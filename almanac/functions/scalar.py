"""Column expressions shared by the operators. All are built-in Spark expressions, none a UDF.

Numeric agreement rules:

* One-decimal rounding scales by ten, rounds half to even in double arithmetic and scales back,
  which is what NumPy does; Spark's ``round`` (half up) and ``bround`` on the decimal value both
  disagree with it on many halved sums.
* Sums and means accumulate in DECIMAL, so the result does not depend on how rows are spread over
  partitions or in which order partial sums meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accumulator type of exact sums: every measure carries at most six decimals.
EXACT = "decimal(18,6)"

# A measure is read only from plain decimal text such as "12", "-3.5" or "1e2".
NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# A day is read only from year-month-day text with a one- or two-digit month and day; there is no year 0.
DAY_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

_INF = float("inf")

# Values up to this size are summed as exact decimals. No measure in °C, mm or km/h comes near it; what lies
# beyond is added up as doubles, so that one absurd value can't overflow a sum and none is changed.
LARGEST_EXACT = 100_000.0


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round1(c: Column | str) -> Column:
    """Round to one decimal, halves to even, in double arithmetic; never returns -0.0."""
    return F.rint(col_(c) * 10.0) / 10.0 + 0.0


def percent_of_days(days: Column | str, total: Column | str) -> Column:
    """``days / total * 100`` rounded by :func:`round1`, in that order; NULL when total is 0."""
    return round1(F.try_divide(col_(days).cast("double"), col_(total).cast("double")) * 100.0)


def within_exact(c: Column | str) -> Column:
    """A measure that can be summed exactly; 0 in place of a larger one."""
    return F.when(F.abs(col_(c)) > LARGEST_EXACT, 0.0).otherwise(col_(c))


def beyond_exact(c: Column | str) -> Column:
    """What :func:`within_exact` leaves out: the measure itself if it is too large, else 0."""
    return F.when(F.abs(col_(c)) > LARGEST_EXACT, col_(c)).otherwise(0.0)


def exact(c: Column | str) -> Column:
    """A measure as an exact decimal for summation; too large ones are left to :func:`beyond_exact`."""
    return within_exact(c).cast(EXACT)


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of a double column, as DECIMAL, without what is :func:`beyond_exact`."""
    return F.sum(exact(c))


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """Exact decimal quotient of a DECIMAL sum and a row count."""
    return col_(total) / col_(count).cast("decimal(20,0)")


def tenths(c: Column | str) -> Column:
    """A one-decimal measure as a whole number of tenths; 0 in place of one that is :func:`beyond_exact`."""
    return F.round(within_exact(c) * 10.0).cast("long")


def sample_std_from_tenths(n: Column | str, s: Column | str, q: Column | str,
                           rest: Column | str, rest_square: Column | str) -> Column:
    """Sample standard deviation from the count, sum and sum of squares of values in tenths.

    ``n * q - s * s`` is formed exactly in DECIMAL(38, 0), so equal multisets give bit-equal
    results whatever the partitioning. ``rest`` and ``rest_square`` are the sums of values too large for that
    and of their squares; where there are any, the deviation is computed in doubles. NULL for fewer than two values.
    """
    n_, s_, q_ = col_(n).cast("decimal(20,0)"), col_(s).cast("decimal(20,0)"), col_(q).cast("decimal(20,0)")
    numerator = (n_ * q_ - s_ * s_).cast("double")
    denominator = col_(n).cast("double") * (col_(n).cast("double") - 1.0)
    exact_std = F.sqrt(F.greatest(numerator, F.lit(0.0)) / denominator) / 10.0
    total, squares = s_.cast("double") / 10.0 + col_(rest), q_.cast("double") / 100.0 + col_(rest_square)
    variance = (squares - total * (total / col_(n))) / (col_(n) - 1.0)
    # The squares of the largest doubles overflow; such a deviation is infinite.
    wide_std = F.nanvl(F.sqrt(F.greatest(variance, F.lit(0.0))), F.lit(_INF))
    return F.when(col_(n) >= 2, F.when(col_(rest_square) > 0, wide_std).otherwise(exact_std))


def parse_day(c: Column | str) -> Column:
    """A real calendar day written year-month-day; NULL for anything else."""
    c = col_(c)
    return F.when(c.rlike(DAY_TEXT), c.try_cast("date"))


def parse_measure(c: Column | str) -> Column:
    """A finite number read from text; NULL for null, empty, ``n/a``, NaN, Infinity or junk."""
    c = col_(c)
    value = F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INF), value)


def labels_lookup(index: Column | str, labels: Sequence[str]) -> Column:
    """Label of a 1-based index (a month number), NULL outside the list."""
    return F.try_element_at(F.array(*[F.lit(x) for x in labels]), col_(index))


def display_date(c: Column | str) -> Column:
    """A date as day/month/year text with two-digit day and month, such as 08/03/2024."""
    return F.date_format(col_(c), "dd/MM/yyyy")


def city_slug(c: Column | str) -> Column:
    """File-name form of a city: lower case, each space an underscore."""
    return F.lower(F.replace(col_(c), F.lit(" "), F.lit("_")))


def display_metric(c: Column | str, kind: str) -> Column:
    """Display text of a finding: percentages with no decimals, degrees and millimetres with one.

    Percentages arrive already rounded to one decimal and are rounded again here, halves to even.
    """
    c = col_(c)
    # The pattern form of format_number writes no thousands separators.
    if kind == "percent":
        return F.concat(F.call_function("format_number", c, F.lit("0")), F.lit("%"))
    if kind == "celsius":
        return F.concat(F.call_function("format_number", c, F.lit("0.0")), F.lit("°C"))
    if kind == "mm":
        return F.concat(F.call_function("format_number", c, F.lit("0.0")), F.lit(" mm"))
    raise ValueError(f"unknown metric kind: {kind}")


def count_true(c: Column | str) -> Column:
    """Aggregate: number of rows where the condition holds, as BIGINT."""
    return F.count_if(col_(c)).cast("long")


def with_computed_once(frame: DataFrame, columns: dict[str, Column], keep: Sequence[str]) -> DataFrame:
    """``frame``'s ``keep`` columns plus ``columns``, each expression evaluated once per row.

    Catalyst pushes a filter below the projection that computes its columns and copies each
    referenced expression into the filter, so a filter on parsed values parses a second time (a JSON
    body, once per reference). Columns produced by a generator are not copied that way: ``inline``
    over a one-element array yields exactly one row per input row, with the values computed once.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return frame.select(*keep, F.inline(packed))
