"""Row numbers within groups that stay distributed when one group is huge.

``Window.partitionBy(group).orderBy(...)`` sends every row of a group to one
task. When a single profile can hold a third of all records, that task is the
whole job. ``rank_within`` instead range-partitions the rows on the full sort
key (group, order..., ending in a unique key), so a large group is spread over
many tasks. Each task's rows are tagged with the task number and their position
in it, and the tagged rows are written once as a Parquet table in the shared
checkpoint folder. From that table a small aggregation counts rows per task and
group, a window over those counts (one row per task and group) gives each
task's starting offset, and a row's number is its offset plus its position.

Writing the tagged rows cuts the lineage: range bounds come from sampling, and a
re-executed shuffle over shuffled input may sample differently, so counts and
positions must come from one materialisation. The written table also survives
the loss of executors.

For "first n per group" use ``top_n_within`` instead: Spark plans it as a
``WindowGroupLimit`` that trims every task to n rows per group before the
shuffle, so a large group never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellgauge.session import new_scratch_dir

_PART = "_rank_part"
_POS = "_rank_pos"

# Sort directions for ``order`` items given as (column, direction).
_DIRECTIONS = {
    "asc": lambda c: c.asc(),
    "desc": lambda c: c.desc(),
    "asc_nulls_first": lambda c: c.asc_nulls_first(),
    "asc_nulls_last": lambda c: c.asc_nulls_last(),
    "desc_nulls_first": lambda c: c.desc_nulls_first(),
    "desc_nulls_last": lambda c: c.desc_nulls_last(),
}

OrderItem = str | tuple[str, str]


def _split(order: Sequence[OrderItem]) -> tuple[list[str], list[Column]]:
    names, sorts = [], []
    for item in order:
        name, how = (item, "asc") if isinstance(item, str) else item
        names.append(name)
        sorts.append(_DIRECTIONS[how](F.col(name)))
    return names, sorts


def sort_columns(order: Sequence[OrderItem]) -> list[Column]:
    return _split(order)[1]


def _tagged(df: DataFrame, by: list[str], order: Sequence[OrderItem]) -> DataFrame:
    """The rows, written in order, with their task and a position that grows over all tasks."""
    sort_keys = [*[F.col(c).asc_nulls_first() for c in by], *sort_columns(order)]
    # Partition count and sizes are left to the session and AQE (which may merge
    # small ranges); partitions stay in key order, and the written table fixes them.
    ordered = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    tagged = ordered.withColumn(_PART, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id()
    )
    path = f"{new_scratch_dir(df.sparkSession, 'rank')}/tagged"
    tagged.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _offsets(tagged: DataFrame, by: list[str], size: Column, first: Column) -> tuple[DataFrame, Column]:
    """Per task and group: what ``size`` adds up to in earlier tasks of the group, as
    ``_rank_before``, with ``first`` as ``_rank_first``; and how to join it to ``tagged``."""
    counts = tagged.groupBy(_PART, *by).agg(size.alias("_rank_n"), first.alias("_rank_first"))
    before = Window.partitionBy(*by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    part_keys = [_PART, *by]
    o = counts.select(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(part_keys)],
        F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_before"),
        "_rank_first",
    )
    same = [tagged[c].eqNullSafe(o[f"_o{i}"]) for i, c in enumerate(part_keys)]
    return o, reduce(Column.__and__, same)


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[OrderItem],
    name: str = "rank",
) -> DataFrame:
    """Add ``name``: the 1-based row number of each row within its ``by`` group.

    ``order`` names columns, each optionally with a direction such as
    ``("timestamp", "desc_nulls_last")``; together with ``by`` they must be
    unique per row, so the numbering is a strict, repeatable order.
    """
    by = list(by)
    tagged = _tagged(df, by, order)

    # One offset row per task and group: AQE broadcasts it while it is small.
    offsets, same = _offsets(tagged, by, F.count(F.lit(1)), F.min(_POS))
    rank = F.col("_rank_before") + (F.col(_POS) - F.col("_rank_first")) + 1
    return (
        tagged.join(offsets, on=same, how="inner")
        .withColumn(name, rank.cast("long"))
        .select(*df.columns, name)
    )


def running_count_within(
    df: DataFrame, by: Sequence[str], order: Sequence[OrderItem], flag: Column, name: str, position: str
) -> DataFrame:
    """Add ``name``: how many rows of the ``by`` group satisfy ``flag`` up to and including
    this one in ``order``, and ``position``, a number that grows in that order.

    Every task counts within its own range of a group and starts from what the ranges
    before it hold, so a huge group is never in one task. ``flag`` must not be null."""
    by = list(by)
    tagged = _tagged(df.withColumn("_flag", flag.cast("int")), by, order)
    offsets, same = _offsets(tagged, by, F.sum("_flag"), F.min(_POS))
    here = Window.partitionBy(_PART, *by).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    counted = tagged.withColumn("_here", F.sum("_flag").over(here)).join(offsets, on=same, how="inner")
    return counted.select(
        *df.columns, (F.col("_rank_before") + F.col("_here")).cast("long").alias(name), F.col(_POS).alias(position)
    )


def top_n_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[OrderItem],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each ``by`` group in ``order``, numbered 1..n."""
    sorts = sort_columns(order)
    if by:
        w = Window.partitionBy(*by).orderBy(*sorts)
        return df.withColumn(name, F.row_number().over(w).cast("long")).filter(F.col(name) <= n)
    # Pooled: a global top-n, then numbering of at most n rows.
    top = df.orderBy(*sorts).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*sorts)).cast("long"))
