"""Forecast of each street's crimes in a month, learned from earlier months only.

A street's counts form a complete calendar, months without crimes included. A
forecast is the mean or the median of its latest months. How many months, and
which of the two, is learned: the choice with the smallest total error when
the latest earlier months are forecast in the same way from those before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOWS = (1, 2, 3, 6, 9, 12, 18, 24)
#: So many months before the forecast one are used to compare the choices.
TRIED_MONTHS = 6


def _level(counts: Column, months: int, median: bool) -> Column:
    """Mean or median of the first ``months`` counts, or of all if there are fewer."""
    latest = F.slice(counts, 1, months)
    if not median:
        return F.aggregate(latest, F.lit(0.0), lambda total, n: total + n) / F.greatest(F.size(latest), F.lit(1))
    ordered = F.array_sort(latest)
    return F.coalesce(F.get(ordered, F.floor((F.size(latest) - 1) / 2).cast("int")).cast("double"), F.lit(0.0))


def street_crime_forecast(crimes: DataFrame, month: str) -> DataFrame:
    """Predicted and recorded crimes of every street in ``month`` (``yyyy-MM``).

    Streets are those with a crime in an earlier month. ``predicted_count``
    depends on earlier months only. Crimes without a valid month are ignored.
    """
    year, number = map(int, month.split("-"))
    ago = (F.lit(year * 12 + number) - F.col("year") * 12 - F.col("month_num")).cast("int")
    monthly = (crimes.where("year is not null").select("street_name", ago.alias("ago")).where("ago >= 0")
               .groupBy("street_name", "ago").agg(F.count(F.lit(1)).alias("n")))
    first = min(monthly.agg(F.max("ago")).first()[0] or 0, max(WINDOWS) + TRIED_MONTHS)
    # The calendar has one entry per month, latest first; entry 1 is the month before the forecast one.
    calendar = F.transform(F.sequence(F.lit(0), F.lit(first)), lambda m: F.coalesce(F.col("by_month")[m], F.lit(0)))
    counts = F.collect_list(F.when(F.col("ago") <= first, F.struct("ago", "n")))
    streets = (monthly.groupBy("street_name").agg(F.max("ago").alias("since"), F.map_from_entries(counts).alias("by_month"))
               .where("since > 0").select("street_name", calendar.alias("counts")))

    choices = [(w, median) for w in WINDOWS for median in (False, True)]
    errors = []
    for window, median in choices:
        tried = [F.abs(_level(F.slice("counts", m + 2, window), window, median) - F.col("counts")[m])
                 for m in range(1, min(TRIED_MONTHS, first - 1) + 1)]
        errors.append(F.sum(sum(tried, F.lit(0.0))))
    totals = streets.agg(*[e.alias(f"e{i}") for i, e in enumerate(errors)]).first()
    window, median = choices[min(range(len(choices)), key=lambda i: (totals[i] or 0.0, i))]
    return streets.select(
        "street_name", F.get("counts", F.lit(0)).alias("actual_count"), F.get("counts", F.lit(1)).alias("previous_count"),
        _level(F.slice("counts", 2, window), window, median).alias("predicted_count"))
