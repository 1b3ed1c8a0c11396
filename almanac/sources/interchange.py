"""CSV interchange of the processed daily table, with the declared schema on the way back in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.schemas import DAILY, DAILY_COLUMNS

# Text is kept to the letter: outer white space stays, and a quote within a value is doubled.
_EXACT_TEXT = {"header": True, "dateFormat": "yyyy-MM-dd", "escape": '"',
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Stands for a quoted empty field while reading; an empty field without quotes is NULL.
_EMPTY = "\u0001empty\u0001"


def write_daily_csv(daily: DataFrame, path: str) -> None:
    """Writes the 12 processed columns as CSV with a header row, overwriting earlier output.

    Dates are written year-month-day and booleans as true or false. Values holding a delimiter,
    quote or line break are quoted, and so is empty text, while NULL leaves its field empty;
    :func:`read_daily_csv` reads every value back as it was.
    """
    (daily.select(*DAILY_COLUMNS).write.mode("overwrite")
     .options(**_EXACT_TEXT).option("emptyValue", '""').csv(path))


def read_daily_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a processed-table CSV with the declared schema; a missing path is an error.

    The header must name the declared columns. ``multiLine`` keeps quoted line breaks inside their
    record; each part file is then read by one task, and a table is written as many part files.
    """
    rows = (spark.read.schema(DAILY).options(**_EXACT_TEXT).option("emptyValue", _EMPTY)
            .option("enforceSchema", False).option("multiLine", True).option("mode", "FAILFAST").csv(path))
    texts = [f.name for f in DAILY if f.dataType.typeName() == "string"]
    return rows.withColumns({c: F.when(F.col(c) != _EMPTY, F.col(c)).when(F.col(c) == _EMPTY, "") for c in texts})
