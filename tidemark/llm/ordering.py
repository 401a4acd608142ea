"""Positions within ordered groups of any size.

Rows are dealt out by ranges of (group, order), so a large group lies in several tasks. Each task
works on its own stretch; what the earlier stretches of the same group add up to is worked out
from one total per stretch. Only the group that a range boundary cuts in two has an earlier
stretch, so that table never has more rows than there are ranges, and it can be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

STRETCH = "_stretch"


class Total(NamedTuple):
    """An aggregate, and the same operation on two values."""

    over_rows: Callable[[Column], Column]
    of_two: Callable[[Column, Column], Column]


SUM = Total(F.sum, lambda a, b: a + b)
XOR = Total(F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def running(rows: DataFrame, group: str, order: str, total: Total, values: dict[str, Column]) -> DataFrame:
    """``rows`` of :func:`numbered` with running totals up to and including each row, named by ``values``."""
    parts = {f"_{name}": name for name in values}
    rows = rows.withColumns({part: values[name] for part, name in parts.items()})
    upto = Window.partitionBy(group, STRETCH).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumns({name: total.over_rows(F.col(part)).over(upto) for part, name in parts.items()})
    sums = rows.groupBy(group, STRETCH).agg(*[total.over_rows(F.col(part)).alias(part) for part in parts])
    joined = local.drop(*parts).join(F.broadcast(_earlier(sums, group, total, list(parts))), [group, STRETCH], "left")
    return joined.withColumns({name: total.of_two(F.col(name), F.coalesce(part, F.lit(0))) for part, name in parts.items()}).drop(*parts)


def _earlier(sums: DataFrame, group: str, total: Total, names: list[str]) -> DataFrame:
    """What the stretches before each one add up to, for groups with several stretches."""
    before = Window.partitionBy(group).orderBy(STRETCH).rowsBetween(Window.unboundedPreceding, -1)
    rows = sums.select(group, STRETCH, *[total.over_rows(F.col(name)).over(before).alias(name) for name in names], F.count("*").over(before).alias("_stretches"))
    return rows.where("_stretches > 0").drop("_stretches")


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``position``, counted from 0 within each ``group`` in the given order.

    ``group`` must not be null; nulls in the ``order`` columns come first. The result also carries
    the stretch of each row for :func:`running`.
    """
    dealt = stored(rows.repartitionByRange(group, *order).withColumn(STRETCH, F.spark_partition_id()), "stretches")
    within = Window.partitionBy(group, STRETCH).orderBy(*order)
    placed = dealt.withColumn("position", F.row_number().over(within).cast("long") - 1)
    sizes = dealt.groupBy(group, STRETCH).agg(F.count("*").alias("_before"))
    joined = placed.join(F.broadcast(_earlier(sizes, group, SUM, ["_before"])), [group, STRETCH], "left")
    return joined.withColumn("position", F.col("position") + F.coalesce("_before", F.lit(0))).drop("_before")
