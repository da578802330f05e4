"""Days on which a database's compression ratio moved to a new level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.plans.common import inputs
from chargewise.plans.size_history import DB_KEY, database_size_days

MIN_DAYS = 7
#: What a further level costs, in squared differences of logarithms; higher values give fewer levels.
PENALTY = 0.5
_EQUAL = 1e-9  # totals this close count as equal


def level_starts(values: np.ndarray, min_days: int = MIN_DAYS, penalty: float = PENALTY) -> list[int]:
    """Where the parts begin into which a series is cut at least total cost.

    A part costs the squared differences from its mean, plus the penalty.  Of equal
    totals, fewer parts and then the earlier first cut win.  The best cuts of every
    rest of the series are found from its end, so the effort grows with the square of
    the number of days.
    """
    size = len(values)
    if size < 2 * min_days:
        return [0]
    centred = values - values.mean()  # keeps the sums exact enough
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])
    cost, parts, following = np.full(size + 1, np.inf), np.zeros(size + 1, dtype=np.int64), np.zeros(size + 1, dtype=np.int64)
    cost[size] = 0.0
    for start in range(size - min_days, -1, -1):
        ends = np.arange(start + min_days, size + 1)
        total = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start) + penalty + cost[ends]
        best = np.flatnonzero(total <= total.min() + _EQUAL)
        end = best[np.argmin(parts[ends[best]])]  # the earliest of those with the fewest parts
        cost[start], parts[start], following[start] = total[end], parts[ends[end]] + 1, ends[end]
    starts = [0]
    while following[starts[-1]] < size:
        starts.append(int(following[starts[-1]]))
    return starts


def ratio_levels(days: DataFrame) -> DataFrame:
    """Levels of each database's ratio of uncompressed to compressed GB; one row per level.

    Days without a positive size on both sides are left out.  A database's days come
    together as one row, a few values for each day.
    """
    sized = days.where((F.col("uncompressed_gb") > 0) & (F.col("compressed_gb") > 0))
    value = F.log(F.col("uncompressed_gb").cast("double") / F.col("compressed_gb").cast("double"))
    series = sized.groupBy(*DB_KEY).agg(F.sort_array(F.collect_list(F.struct("usage_date", value.alias("value")))).alias("days"))
    series = series.select(*DB_KEY, "days.usage_date", "days.value")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for account, database, dates, values in batch.itertuples(index=False):
                starts = level_starts(np.asarray(values, dtype=float))
                previous = None
                for start, end in zip(starts, [*starts[1:], len(values)], strict=True):
                    ratio = float(np.exp(np.mean(values[start:end])))
                    rows.append((account, database, dates[start], dates[end - 1], end - start, ratio, previous))
                    previous = ratio
            yield pd.DataFrame(rows, columns=[*DB_KEY, "first_day", "last_day", "days", "ratio", "previous_ratio"])

    schema = "account_key string, database_name string, first_day date, last_day date, days long, ratio double, previous_ratio double"
    return series.mapInPandas(cut, schema)


def ratio_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of the compression ratio of every database over the logged sizes of its tables."""
    tables = inputs(spark, data_dir)
    return ratio_levels(database_size_days(tables, tables.size_log))
