"""Native column functions. They stay inside Spark's generated code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Customer rating bands, best first: a rating at or above the bound gets the label.
RATING_BANDS: tuple[tuple[float, str], ...] = ((9.0, "Amazing"), (8.0, "Good"), (5.0, "Average"))
RATING_DEFAULT = "Bad"

# Sale date and time text such as ``1/5/2023`` and ``13:08``; every field may
# have one or two digits.
EVENT_TIME_FORMAT = "M/d/yyyy H:m"
EVENT_TIME_DIGITS = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}$"

# Sale day text such as ``20190105``.
SALE_DAY_FORMAT = "yyyyMMdd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def threshold_label(c: str | Column, cutoff: float, above: str, otherwise: str) -> Column:
    """``above`` when the value exceeds ``cutoff``, else ``otherwise`` (NULL included).

    NaN exceeds every number, so it gets ``above``.
    """
    return F.when(_col(c) > F.lit(cutoff), F.lit(above)).otherwise(F.lit(otherwise))


def band(c: str | Column, cutoffs: Sequence[tuple[float, str]], default: str) -> Column:
    """The label of the first ``(bound, label)`` with value >= bound, else ``default``.

    NULL gives NULL. NaN gets ``default``: it compares greater than every number
    in Spark, so it is caught before the bounds.
    """
    value = _col(c)
    expr = F.when(value.isNull(), F.lit(None).cast("string")).when(F.isnan(value), F.lit(default))
    for bound, label in cutoffs:
        expr = expr.when(value >= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(default))


def rating_band(c: str | Column) -> Column:
    """Customer rating band: Amazing, Good, Average or Bad."""
    return band(c, RATING_BANDS, RATING_DEFAULT)


def parse_event_time(date: str | Column, time: str | Column, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Timestamp from date and time text; NULL when either is NULL or unparsable.

    The format alone would let a field have more digits than two, so texts in
    the default format are checked for that.
    """
    text = F.concat(_col(date), F.lit(" "), _col(time))
    if fmt == EVENT_TIME_FORMAT:
        text = F.when(text.rlike(EVENT_TIME_DIGITS), text)
    return F.try_to_timestamp(text, F.lit(fmt))


def parse_day(c: str | Column, fmt: str = SALE_DAY_FORMAT) -> Column:
    """Midnight of a day given as text in ``fmt``; NULL for any other form."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def ingestion_time(df: DataFrame, name: str = "ingestion_time") -> DataFrame:
    """Stamp rows with the start time of their micro-batch (one value per batch)."""
    return df.withColumn(name, F.current_timestamp())
