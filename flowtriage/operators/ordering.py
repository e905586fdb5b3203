"""Gap-free numbering of rows in a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the ordering (so a hot value of the
leading column is still split by the rest of the key), sorted inside each
partition and tagged with ``monotonically_increasing_id`` (partition index in
the high bits, position in the low bits).  The tagged rows are checkpointed
so both uses below see the same partitioning, even after an executor loss.
Per-partition counts (one row per partition, a size bounded by the partition
count) give each partition's offset, which is broadcast back while the
partition count stays below a limit, and joined otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from flowtriage.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1
# Rows per range partition when the partition count is derived from the data.
ROWS_PER_RANGE = 2_000_000
# Offsets (one row per partition) are broadcast up to this many partitions.
BROADCAST_OFFSETS_LIMIT = 200_000


def number_rows(df: DataFrame, order: list[Column], name: str = "row_number",
                start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based (or ``start``-based) position of each row in
    ``order``.  The order must be total (end it with a unique key) for the
    numbering to be reproducible."""
    spark = df.sparkSession
    checkpoint_root(spark)
    # The count, the range sample and the shuffle all read the rows.
    df = df.persist()
    if num_partitions is None:
        base = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(base, -(-df.count() // ROWS_PER_RANGE))
    n = num_partitions
    tagged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("__mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    df.unpersist()
    part = F.shiftright(F.col("__mid"), 33)
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__cnt"))
    offsets = counts.select(
        "__part",
        (F.sum("__cnt").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__before"))
    if n <= BROADCAST_OFFSETS_LIMIT:
        offsets = F.broadcast(offsets)
    numbered = tagged.withColumn("__part", part).join(offsets, "__part", "left")
    pos = (F.coalesce(F.col("__before"), F.lit(0)) + (F.col("__mid").bitwiseAND(F.lit(_LOW_BITS)))
           + F.lit(start))
    return numbered.withColumn(name, pos.cast("long")).drop("__part", "__before", "__mid")
