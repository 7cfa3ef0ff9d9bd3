import heapq
import random
from collections import defaultdict

from pyspark.sql import functions as F

from sheetwise.llm.sharding import assign_shards, deal, number_rows, write_shards


def one_by_one(sizes, shards):
    """The sizes that each shard gets from a plain heap over all groups."""
    heap, held = [(0, k) for k in range(shards)], [[] for _ in range(shards)]
    for size in sorted(sizes, reverse=True):
        load, k = heapq.heappop(heap)
        held[k].append(size)
        heapq.heappush(heap, (load + size, k))
    return held


def test_largest_first_to_the_least_loaded():
    assert deal([(3, 3), (5, 1), (4, 1)], 2) == [(5, [1, 0]), (4, [0, 1]), (3, [1, 2])]


def test_whole_rounds_equal_one_group_after_another():
    dice = random.Random(1)
    for _ in range(300):
        shards = dice.randint(1, 7)
        sizes = [(s, dice.choice([1, 2, 5, 40, 300])) for s in dice.sample(range(1, 60), dice.randint(0, 12))]
        held = [[size for size, given in deal(sizes, shards) for _ in range(given[k])] for k in range(shards)]
        assert held == one_by_one([s for s, n in sizes for _ in range(n)], shards)


def test_groups_stay_together_and_are_dealt_as_by_a_heap(documents):
    rows = [(i, "x" * (i * 37 % 900)) for i in range(3000)] + [(5000, None), (5001, None), (5002, "é")]
    rows += [(6000 + i, f"{i % 1000:04}") for i in range(1500)]         # many groups of two sizes
    for few in (10, 200_000):
        got = assign_shards(documents(rows), 4, few_sizes=few).collect()
        assert len(got) == len(rows)
        homes, groups = defaultdict(set), defaultdict(int)
        for r in got:
            homes[r.text].add(r.shard)
            groups[r.text] += r.size
            assert r.size == 16 + len((r.text or "").encode()) and r.score == "kept"
        assert all(len(h) == 1 for h in homes.values())
        held = [sorted((groups[t] for t, h in homes.items() if h == {k}), reverse=True) for k in range(4)]
        assert held == one_by_one(groups.values(), 4)


def test_slots_have_no_gaps(documents):
    rows = [(i, str(i % 50)) for i in range(700)] + [(None, "a"), (3, "3"), (3, "3")]
    slots = defaultdict(list)
    for r in number_rows(assign_shards(documents(rows), 3), "doc_id").collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_written_shards_hold_every_row(spark, documents, tmp_path):
    write_shards(assign_shards(documents([(i, str(i)) for i in range(50)]), 4), f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards").select(F.count_distinct("doc_id")).first()[0] == 50


def test_empty_table(documents):
    assert number_rows(assign_shards(documents([]), 4), "doc_id").count() == 0
