import glob
import gzip
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetwise.llm.neighbours import build_index, search
from sheetwise.llm.warc import page_records, parse, read_archive, record_payloads, resolve_revisits, write_archive


def nearest(rows, query, count):
    vectors = {i: np.array(v, float) for i, v in rows}
    a = vectors[query]
    scored = [(-float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), i) for i, b in vectors.items() if i != query]
    return [i for _, i in sorted(scored)[:count]]


def test_search_finds_nine_tenths_of_the_true_neighbours(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + 0.7 * rng.normal(size=16)).tolist()) for i in range(2000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    index = build_index(table, copies=6, shard_vectors=500)
    got = {}
    for r in search(index, table.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = sum(len(set(got[q]) & set(nearest(rows, q, 5))) for q in got)
    assert len(got) == 40 and hits >= 0.9 * 200
    split = search(index, table.where("vec_id % 50 = 0"), 5, query_bytes=1000)
    assert {(r.query_id, r.rank, r.vec_id) for r in split.collect()} == {(q, k, v) for q in got for k, v in enumerate(got[q], start=1)}


def test_more_queries_than_are_searched_together(spark, monkeypatch):
    from sheetwise.llm import neighbours
    vectors = np.random.default_rng(1).normal(size=(300, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    index = build_index(table, copies=3)
    whole = {tuple(r)[:3] for r in search(index, table, 2).collect()}
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 7)
    assert whole == {tuple(r)[:3] for r in search(index, table, 2).collect()} and len(whole) == 600


def test_copies_odd_vectors_and_few_candidates(spark):
    rows = [(i, [1.0, 0.0]) for i in range(30)] + [(40, [0.0, 1.0]), (41, [0.0, 0.0]), (42, None), (43, [1.0, None]),
                                                  (44, [float("nan"), 1.0]), (50, [1.0, 2.0, 3.0]), (40, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in search(build_index(table, copies=4), table, 3).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got[0] == [1, 2, 3] and got[2] == [0, 1, 3] and got[29] == [0, 1, 2] and got[40] == [0, 1, 2]
    assert set(got) == {*range(30), 40}
    assert search(build_index(table.limit(0), copies=4), table, 3).count() == 0


def test_archives_give_every_page_back(spark, tmp_path):
    """Pages made up for the test; one quotes an archive's own marks."""
    tricky = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nü"
    rows = [(1, "http://a", "same"), (2, "http://b\r\nX: y", "same"), (3, None, "same"), (4, "u", tricky), (5, "u", None),
            (6, "u", ""), (7, "u", "é" * 70000), (None, "u", "no id"), (3, None, "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archive(resolve_revisits(page_records(pages)), f"{tmp_path}/archive", records_per_file=2)
    read = read_archive(spark, f"{tmp_path}/archive")
    stored = {bytes(r.payload).decode() for r in read.where("record_type = 'response'").collect()}
    assert stored == {"same", tricky, "", "é" * 70000, "no id"}
    got = {(r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in record_payloads(read).collect()}
    assert got == {("1", "revisit", "3", 4), ("2", "revisit", "3", 4), ("3", "response", None, 4), ("5", "revisit", "6", 0),
                   ("4", "response", None, len(tricky.encode())), ("6", "response", None, 0), ("7", "response", None, 140000),
                   (None, "response", None, 5)}
    digest = read.where("record_id = '1'").first().payload_digest
    import base64
    assert digest == base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    assert resolve_revisits(page_records(pages), least_bytes=1).where(F.col("record_id") == 5).first().record_type == "response"


def test_files_are_bounded_by_bytes(spark, tmp_path):
    sizes = [10, 10, 700, 900, 1500, 9000, 20] * 30
    pages = spark.createDataFrame([(i, "u", f"{i:04}" + "x" * (n - 4)) for i, n in enumerate(sizes)], "page_id long, url string, html string")
    path = f"{tmp_path}/archive"
    write_archive(resolve_revisits(page_records(pages.coalesce(2))), path, records_per_file=20, file_bytes=4000)
    files = [[len(block) for _, block in parse(gzip.open(file))] for file in glob.glob(f"{path}/*/part-*")]
    assert sum(map(len, files)) == len(sizes)
    assert all(len(f) == 1 or (sum(f) <= 4000 and len(f) <= 20) for f in files)
    assert {r.record_id: len(r.payload) for r in read_archive(spark, path).collect()} == {str(i): n for i, n in enumerate(sizes)}


@pytest.mark.parametrize("values", [1, 7, 1 << 20])
def test_the_filter_changes_nothing(spark, values):
    pages = spark.createDataFrame([(i, "u", str(i % 37 if i % 3 else i)) for i in range(200)], "page_id long, url string, html string")
    got = {(r.record_id, r.refers_to) for r in resolve_revisits(page_records(pages), filter_values=values).collect()}
    last = {}
    for r in pages.collect():
        last[r.html] = r.page_id
    assert got == {(r.page_id, None if last[r.html] == r.page_id else last[r.html]) for r in pages.collect()}
