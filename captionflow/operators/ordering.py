"""Global row positions without a single-partition window.

Spark has no row order, and ``row_number()`` over an unpartitioned window
pulls every row into one task.  Instead the rows are cut into cells of bounded
size (a group key plus a block of the order key), each cell is numbered with a
partitioned window, and the cells get offsets from running counts over the
small table of cell sizes, summed per group and then over group totals.  The
big side is shuffled once, on the cell key, and the offset join reuses that
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per cell when a BIGINT order key is cut into blocks (2**16).
DEFAULT_BLOCK_BITS = 16
# Cells per group when offsets of a single-column cell key are summed in two levels (2**10).
_GROUP_BITS = 10


def block_of(col: str | Column, bits: int = DEFAULT_BLOCK_BITS) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.shiftright(c, bits)


def running_totals(cells: DataFrame, group: str, inner: str, count: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``count`` over all cells before, in the order (group, inner).

    One window sums inside each group and one over the group totals, so no task
    holds all cells.
    """
    inside = Window.partitionBy(group).orderBy(inner).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    totals = cells.groupBy(group).agg(F.sum(count).alias("_total")).select(
        F.col(group).alias("_group"), F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_earlier"))
    summed = cells.withColumn("_inside", F.coalesce(F.sum(count).over(inside), F.lit(0)))
    return summed.join(totals, F.col(group).eqNullSafe(F.col("_group"))).withColumn(
        out, F.col("_inside") + F.col("_earlier")).drop("_group", "_inside", "_earlier")


def assign_positions(df: DataFrame, cell_cols: Sequence[str | Column], order_cols: Sequence[str | Column],
                     out_col: str, first: int | None = None) -> DataFrame:
    """Add ``out_col``: 0-based position of each row in the order (cells, order_cols).

    With ``first``, only the rows at positions below it are kept; cells that
    start beyond it are dropped before any row is numbered.

    ``cell_cols`` must be a prefix of the total order that cuts the rows into
    cells of bounded size, for example ``[shard, shard_row >> 16]``; the order
    within a cell comes from ``order_cols`` and must be total.
    """
    cell_names = []
    cols = []
    for i, c in enumerate(cell_cols):
        name = f"_cell{i}"
        cell_names.append(name)
        cols.append((F.col(c) if isinstance(c, str) else c).alias(name))
    with_cell = df.select("*", *cols)
    sizes = with_cell.groupBy(*cell_names).agg(F.count(F.lit(1)).alias("_cell_rows"))
    # Offsets in two levels, so no window runs over all cells in one task: a running sum inside each
    # group (the first cell column, or a super-block of 2**10 cells) and one over the group totals.
    if len(cell_names) >= 2:
        group, inner = [cell_names[0]], cell_names[1:]
    else:
        sizes = sizes.withColumn("_group", F.shiftright(cell_names[0], _GROUP_BITS))
        group, inner = ["_group"], cell_names
    before = Window.partitionBy(*group).orderBy(*inner).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_in_group", F.coalesce(F.sum("_cell_rows").over(before), F.lit(0)))
    totals = sizes.groupBy(*group).agg(F.sum("_cell_rows").alias("_group_rows"))
    earlier_groups = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*group, F.coalesce(F.sum("_group_rows").over(earlier_groups), F.lit(0)).alias("_g_off"))
    offsets = sizes.join(totals, group).select(
        *cell_names, (F.col("_g_off") + F.col("_in_group")).alias("_cell_offset"))
    within = Window.partitionBy(*cell_names).orderBy(*order_cols)
    if first is None:
        numbered = with_cell.withColumn("_cell_rank", F.row_number().over(within) - F.lit(1)).join(offsets, cell_names)
    else:
        started = with_cell.join(offsets.filter(F.col("_cell_offset") < F.lit(first)), cell_names)
        numbered = started.withColumn("_cell_rank", F.row_number().over(within) - F.lit(1)).filter(
            F.col("_cell_offset") + F.col("_cell_rank") < F.lit(first))
    return (numbered.withColumn(out_col, (F.col("_cell_offset") + F.col("_cell_rank")).cast("bigint"))
            .drop(*cell_names, "_cell_offset", "_cell_rank"))


def positions_by_key(df: DataFrame, key: str, out_col: str, bits: int = DEFAULT_BLOCK_BITS,
                     first: int | None = None) -> DataFrame:
    """0-based position by a unique, non-negative BIGINT key; with ``first``, only of that many rows."""
    return assign_positions(df, [block_of(key, bits)], [key], out_col, first)


def take_first(df: DataFrame, order_col: str, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by a unique BIGINT ``order_col``, with their 0-based rank.

    Cells of the order key that start beyond the first ``n`` rows are dropped
    before any row is numbered, and no task holds the whole selection.
    """
    if n is None or n < 0:
        raise ValueError(f"the number of rows to keep must be >= 0, got {n!r}")
    return positions_by_key(df, order_col, rank_col, first=n)
