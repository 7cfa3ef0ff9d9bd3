"""Longest-processing-time sharding: groups of equal texts onto shards of near-equal size."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes that a document takes besides its text.
ROW_BYTES = 16
#: Numbered ranges for each shard.
RANGES = 64
#: Distinct group sizes up to which their table is sent to every task.
FEW_SIZES = 200_000


def text_bytes(text: str = "text") -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + ROW_BYTES


def deal(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, list[int]]]:
    """[(size, groups for each shard)] for the number of groups of each size, largest first.

    Every group goes to the shard with the smallest load so far, the lower one of
    equals.  When many groups have one size, whole rounds over the shards are
    dealt at once, with the same outcome as one group after another.
    """
    heap, dealt = [(0, shard) for shard in range(shards)], []
    for size, count in sorted(sizes, reverse=True):
        given = [0] * shards
        if count > shards:
            def reached(level: int) -> list[int]:
                return [max(0, (level - load) // size + 1) for load, _ in heap]
            # The highest level that the groups can fill all shards up to.
            low, high = heap[0][0] - 1, heap[0][0] + size * count
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if sum(reached(middle)) <= count else (low, middle - 1)
            for (_, shard), groups in zip(heap, reached(low)):
                given[shard] = groups
            heap = [(load + size * given[shard], shard) for load, shard in heap]
            heapq.heapify(heap)
        for _ in range(count - sum(given)):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            given[shard] += 1
        dealt.append((size, given))
    return dealt


def assign_shards(docs: DataFrame, shards: int, text: str = "text", few_sizes: int = FEW_SIZES) -> DataFrame:
    """Add ``size`` (bytes) and ``shard`` to every row; rows of equal texts share a shard.

    Groups of equal texts are dealt out by size.  The driver sees how many groups
    have each size, and each group finds its shard by its number among those of
    its size.  Null texts form one group, empty ones another; very long texts
    count like others.
    """
    sized = docs.withColumns({"size": text_bytes(text), "_group": F.xxhash64(F.col(text).isNull(), text)})
    groups = sized.groupBy("_group").agg(F.sum("size").alias("bytes")).checkpoint()
    sizes = [tuple(r) for r in groups.groupBy("bytes").count().toLocalIterator()]
    # A size's groups are numbered, and each shard that gets some takes those from a first number on.
    ranges = [(size, [(sum(given[:k]), k) for k, groups in enumerate(given) if groups]) for size, given in deal(sizes, shards)]
    few = len(ranges) <= few_sizes
    ranges = docs.sparkSession.createDataFrame(ranges, "bytes bigint, ranges array<struct<first:bigint,shard:int>>")
    numbered = number_rows(groups, "_group", within="bytes", few=False)
    own = F.element_at(F.filter("ranges", lambda r: r["first"] <= F.col("slot")), -1)["shard"]
    placed = numbered.join(F.broadcast(ranges) if few else ranges, "bytes").select("_group", own.alias("shard"))
    return (sized.drop("shard").join(placed, "_group")
            .select(*[c for c in docs.columns if c not in ("size", "shard")], "size", "shard"))


def number_rows(rows: DataFrame, key: str, within: str = "shard", ranges: int = RANGES,
                few: bool = True) -> DataFrame:
    """Add ``slot``: gapless numbers from 0 inside each value of ``within``.

    Rows are numbered in hash ranges of ``key``, which start where the ranges
    before them end, so no task holds all rows of a shard.  Only the counts of
    the ranges are summed in one place.  ``few`` says that ``within`` has few
    values, so that their ranges' starts can be sent to every task.
    """
    cut = rows.withColumn("_range", F.pmod(F.xxhash64(key), F.lit(ranges)))
    before = Window.partitionBy(within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cut.groupBy(within, "_range").agg(F.count("*").alias("_rows"))
               .select(within, "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    place = F.row_number().over(Window.partitionBy(within, "_range").orderBy(key)) - 1
    return (cut.withColumn("_place", place).join(F.broadcast(offsets) if few else offsets, [within, "_range"])
            .withColumn("slot", (F.col("_place") + F.col("_offset")).cast("bigint"))
            .drop("_range", "_place", "_offset"))


def write_shards(assigned: DataFrame, path: str, files_per_shard: int = 8) -> None:
    """Write one folder a shard, each in ``files_per_shard`` files; the folder must be new."""
    part = F.pmod(F.xxhash64("size", F.monotonically_increasing_id()), F.lit(files_per_shard))
    (assigned.withColumn("_part", part).repartition("shard", "_part").drop("_part")
     .write.partitionBy("shard").parquet(path))
