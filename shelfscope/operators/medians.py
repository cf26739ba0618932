"""Exact medians per group, whatever the size of a group.

Values are put in one global order by group and value, which Spark sorts in parallel; a
group's median stands at a place that follows from where the group starts and how many
values it has.  No group is gathered in one task and no value is approximated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.ids import assign_ids


def exact_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: ``keys``, ``low`` and ``high`` (the middle two values, equal if there is one) and ``n``.

    Null values are left out; groups without any value are absent.  Null keys form a group.
    """
    values = df.where(F.col(value).isNotNull()).select(*keys, value)
    placed = assign_ids(values, [*keys, value], 0, "_place")
    groups = placed.groupBy(*keys).agg(F.min("_place").alias("_start"), F.count("*").alias("n"))
    middle = F.array(F.expr("_start + (n - 1) div 2"), F.expr("_start + n div 2"))
    wanted = groups.select(*keys, "n", F.explode(F.array_distinct(middle)).alias("_place"))
    return (wanted.join(placed.select("_place", value), "_place").groupBy(*keys)
            .agg(F.min(value).alias("low"), F.max(value).alias("high"), F.max("n").alias("n")))
