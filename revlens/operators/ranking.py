"""Global positions, dense dictionaries and top-n reports.

A global ``row_number()`` without a partition runs in a single task.  Here a
position over a table of any size is computed in parallel instead:

1. range-partition the rows on the sort order and sort each partition;
2. freeze a per-partition row number with ``monotonically_increasing_id``
   (partition index in the upper bits) by writing the rows to a table under
   the shared folder, so a recomputed task cannot renumber rows (one job; a
   checkpoint of an unpersisted plan would compute it twice);
3. count rows per partition -- one row per partition -- and turn the counts
   into offsets with a window over that tiny table;
4. broadcast the offsets (their size is bounded by the partition count) and
   add them to the local row numbers.

A top-n with a fixed ``n`` uses ``orderBy().limit(n)`` instead, which Spark
plans as a per-partition top-n followed by a merge of at most ``n`` rows per
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.sources.storage import new_run_dir, write_and_reload

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def with_global_position(
    df: DataFrame, order: list[Column], out_col: str, start: int = 0
) -> DataFrame:
    """Add ``out_col``: the row's position in ``order`` (from ``start``), computed in parallel.

    ``order`` must be a total order (end it with a unique key) for positions to
    be repeatable.
    """
    numbered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_rl_pos", F.monotonically_increasing_id())
    )
    ordered = write_and_reload(numbered, new_run_dir(df.sparkSession, "positions"))
    part = F.shiftright(F.col("_rl_pos"), _LOCAL_BITS)
    local = F.col("_rl_pos").bitwiseAND(F.lit(_LOCAL_MASK))
    sizes = ordered.groupBy(part.alias("_rl_part")).agg(F.count(F.lit(1)).alias("_rl_n"))
    before = Window.orderBy("_rl_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_rl_part", F.coalesce(F.sum("_rl_n").over(before), F.lit(0)).alias("_rl_offset")
    )
    positioned = ordered.join(F.broadcast(offsets), part == F.col("_rl_part"))
    position = F.col("_rl_offset") + local + F.lit(start)
    return positioned.withColumn(out_col, position).drop("_rl_pos", "_rl_part", "_rl_offset")


def dense_index(
    keys: DataFrame, key: str, count_col: str, id_col: str
) -> DataFrame:
    """Dense ``id_col`` from 0 by ``count_col`` descending, then ``key`` ascending (binary order).

    ``keys`` holds one row per distinct ``key``.  Equivalent to a frequency
    ordered string indexer with alphabetical tie-break, without collecting the
    keys to the driver.
    """
    order = [F.col(count_col).desc(), F.col(key).asc()]
    indexed = with_global_position(keys, order, id_col, start=0)
    return indexed.select(key, F.col(id_col).cast("int").alias(id_col), count_col)


def top_n(
    df: DataFrame, order: list[Column], n: int | None, rank_col: str = "rank"
) -> DataFrame:
    """First ``n`` rows of ``df`` in ``order`` with a rank from 1; all rows when ``n`` is None.

    ``order`` should end with a unique key so that ranks are repeatable.
    """
    if n is None:
        ranked = with_global_position(df, order, rank_col, start=1)
        return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))
    if n <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    df: DataFrame, group: list[str], order: list[Column], n, rank_col: str = "rank"
) -> DataFrame:
    """First ``n`` rows of each group in ``order``, with a rank from 1.

    ``n`` is an int or a column of ``df`` (a per-row limit).  Spark pushes the
    rank limit into a per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    limit = F.lit(n) if isinstance(n, int) else (F.col(n) if isinstance(n, str) else n)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= limit)
