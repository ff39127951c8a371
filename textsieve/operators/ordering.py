"""Positions and running totals inside large ordered groups, without one task per group.

A record list, an upload file, a tenant or a log stream can hold a large share
of all rows, so ``Window.partitionBy(key).orderBy(...)`` would put that whole
group into one task. The helpers here split each group into bounded blocks
that follow the order, number rows inside a block with a small window, and add
the totals of earlier blocks from a per-block aggregate (one row per block,
tiny next to the data).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block when blocks are cut from a dense integer order column.
BLOCK_ROWS = 1 << 16


def int_blocks(col: str, size: int = BLOCK_ROWS) -> Column:
    """Block number of a dense (or near-dense) integer order column such as a position or line number."""
    return F.floor(F.col(col) / F.lit(size))


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: dict[str, str],
    blocks: Sequence[Column],
    inclusive: bool = True,
    group_totals: dict[str, str] | None = None,
) -> DataFrame:
    """Add running sums of numeric columns within each key group, following ``order``.

    ``values`` maps output column -> input column. ``blocks`` are expressions
    whose tuple is non-decreasing along ``order`` inside a group; each block
    must be of bounded size. With ``inclusive`` False a sum covers only
    strictly earlier rows. ``group_totals`` maps further output columns to
    those of ``values`` whose sum over the whole group they take.
    """
    group_totals = group_totals or {}
    keys, order = list(keys), list(order)
    bnames = [f"_b{i}" for i in range(len(blocks))]
    b = df
    for name, expr in zip(bnames, blocks):
        b = b.withColumn(name, expr)
    frame = Window.partitionBy(*keys, *bnames).orderBy(*order)
    frame = frame.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    local = b
    for out, src in values.items():
        local = local.withColumn(f"_loc_{out}", F.coalesce(F.sum(src).over(frame), F.lit(0)))
    # Block totals come from the windowed rows, which are already partitioned
    # by (keys, block): no second shuffle of the data and no second pass over
    # its lineage.
    sums = local.groupBy(*keys, *bnames).agg(*[F.sum(src).alias(f"_bs_{out}") for out, src in values.items()])
    earlier = Window.partitionBy(*keys).orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *keys,
        *bnames,
        *[F.coalesce(F.sum(f"_bs_{o}").over(earlier), F.lit(0)).alias(f"_off_{o}") for o in values],
        *[F.sum(f"_bs_{o}").over(Window.partitionBy(*keys)).alias(t) for t, o in group_totals.items()],
    )
    joined = local.join(offsets, on=[*keys, *bnames], how="inner")
    for out in values:
        joined = joined.withColumn(out, (F.col(f"_loc_{out}") + F.col(f"_off_{out}")).cast("bigint"))
    return joined.drop(*bnames, *[f"_loc_{o}" for o in values], *[f"_off_{o}" for o in values])


def dense_index(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | str,
    out: str = "idx",
    blocks: Sequence[Column] | None = None,
) -> DataFrame:
    """0-based position of each row within its key group by ``order``, with no gaps.

    With a single integer order column the blocks default to ranges of it.
    """
    order = [order] if isinstance(order, str) else list(order)
    if blocks is None:
        if len(order) != 1:
            raise ValueError("blocks are required for a multi-column order")
        blocks = [int_blocks(order[0])]
    ones = df.withColumn("_one", F.lit(1))
    return running_totals(ones, keys, order, {out: "_one"}, blocks, inclusive=False).drop("_one")
