"""Pairs of names that differ in few characters, without comparing all names.

Two names within a distance of d become equal once at most d characters are deleted
from each.  So both sides list what such deletions leave, only names that have a
remainder in common are compared, and no pair is missed.  A name of n characters has
about n^d / d! remainders.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that list remainders.  Names are few bytes before and many after, so their size can't set the number.
NAME_TASKS = 48


def plain_name(name: Column) -> Column:
    """The name as compared: without spaces at its ends, A-Z as a-z."""
    return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)


def _one_deleted(name: Column) -> Column:
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def _remainders(name: Column, distance: int) -> Column:
    """Hashes of what is left of a name after deleting up to ``distance`` characters."""
    level = F.array(name)
    levels = [level]
    for _ in range(distance):
        level = F.array_distinct(F.flatten(F.transform(level, _one_deleted)))
        levels.append(level)
    return F.array_distinct(F.transform(F.concat(*levels), lambda rest: F.xxhash64(rest)))


def close_names(left: DataFrame, right: DataFrame, group: str, left_name: str, right_name: str, distance: int = 2) -> DataFrame:
    """Pairs of distinct names of the same ``group`` within an edit distance, with the ``distance``.

    Counts single characters inserted, deleted or replaced between the names of
    :func:`plain_name`.  Null names match nothing.
    """

    def listed(frame: DataFrame, name: str) -> DataFrame:
        names = frame.select(group, name).where(F.col(name).isNotNull()).distinct().repartition(NAME_TASKS, group, name)
        return names.select(group, name, F.explode(_remainders(plain_name(F.col(name)), distance)).alias("remainder"))

    # Merged, not broadcast: a name has hundreds of remainders, which the size of its table doesn't tell.
    shared = listed(left, left_name).hint("merge").join(listed(right, right_name), [group, "remainder"])
    pairs = shared.select(group, left_name, right_name).distinct()
    apart = F.levenshtein(plain_name(F.col(left_name)), plain_name(F.col(right_name)))
    return pairs.withColumn("distance", apart).where(F.col("distance") <= distance)
