"""The pipeline's steps on made-up documents, and the operators on tables with clashing column names."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sheetwise.llm import (decontamination, language_model, neighbours, personal_data, quality, sharding, simhash,
                           stages, tokenization, toxicity, warc)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = "the river runs past an old mill where people bake bread and talk about rain while boats wait".split()
LEAK = "which seven bridges cross the wide brown water below the castle hill today"
ODD = [(9001, "", None, None, None), (9002, None, "en", "a", 0), (None, None, None, None, None), (9003, "rain " * 40_000, "en", "a", 200_000)]


def plain(rng):
    words = rng.choice(WORDS, 72)
    return ".\n".join(" ".join(words[i:i + 12]) for i in range(0, 72, 12))


def made_up_documents():
    rng = np.random.default_rng(7)
    good = [plain(rng) for _ in range(60)]
    good[10] = good[11].upper()
    good[20] += f"\n{LEAK}"
    good[30] += "\nWrite to someone@mail.example today"
    junk = [plain(rng).replace(" ", " ### ").upper() for _ in range(60)]
    return [(i, t, "en", "a", len(t)) for i, t in enumerate(good + junk)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of tables with the odd rows and an extra column in the documents."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = made_up_documents()
    spark.createDataFrame(rows + ODD, SCHEMA).withColumn("score", F.lit("extra")).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i, *_ in rows] + [(None, 1, None), (3, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [("q1", LEAK), (None, None), ("q2", "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_pipeline_drops_what_each_step_names_and_keeps_the_rest(spark, folder):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    kept = {i for i in rows if i is not None and i < 9000}
    assert kept == set(range(60)) - {11, 20}
    own = spark.createDataFrame([(30, rows[30].tokens)], "doc_id bigint, tokens array<int>")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        text = tokenization.decode(own, file.read()).first().decoded
    assert "[email]" in text and "someone" not in text and rows[30].n_chars == len(text)


def test_every_step_keeps_the_columns_and_takes_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for table in (docs.limit(0), docs.where("doc_id > 9000 or doc_id is null")):
        for _, step in corpus_pipeline.STAGES[:-1]:
            out = step(spark, table, folder)
            assert tuple(out.columns) == stages.COLUMNS
            assert out.count() <= table.count()
        assert stages.tokenize(spark, table, folder).count() == table.count()


def test_columns_of_the_callers_own_may_have_any_name(spark):
    """Inputs that already hold columns named like those the operators add or use."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    names = ["fingerprint", "score", "spans", "redacted", "tokens", "decoded", "n_words", "n_hit", "items", "hits", "size", "shard",
             "slot", "row_key", "representative", "component_id", "label", "trained", "word", "bytes", "unit", "alone", "training",
             "n_tokens", "toxic_spans", "bad_lines", "quality", "toxic", "held_out", "vec_id", "block"]
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b c"), (3, None)], "doc_id bigint, text string").withColumns(
        {n: F.lit("own") for n in names})
    labels = spark.createDataFrame([(1, 1, 1, "own"), (3, 0, 0, "own")], "doc_id bigint, quality int, toxic int, label string")
    items = spark.createDataFrame([("q", "a b", "own")], "item_id string, text string, n_hit string")
    results = {
        "fingerprints": simhash.near_duplicates(docs),
        "leaks": decontamination.find_leaks(docs, items),
        "quality": quality.score_quality(docs, quality.fit_quality(docs, labels)),
        "toxicity": toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
        "spans": personal_data.redact_personal_data(docs),
        "tokens": tokenization.decode(tokenization.encode(docs, model), model),
        "likelihood": language_model.score_documents(docs, model, F.lit(True)),
        "shards": sharding.number_rows(sharding.assign_shards(docs, 3), "doc_id"),
    }
    for name, rows in results.items():
        assert sorted(r.doc_id for r in rows.collect()) == [1, 2, 3], name
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [1, 3]

    extra = {n: F.lit("own") for n in ("size", "shard", "rank", "score", "query_id", "block", "payload", "record_type", "refers_to")}
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(4)], "vec_id bigint, embedding array<double>").withColumns(extra)
    assert neighbours.search(neighbours.build_index(vectors, copies=2), vectors, 1).count() == 4
    pages = spark.createDataFrame([(1, "u", "x"), (2, "u", "x")], "page_id bigint, url string, html string").withColumns(extra)
    assert warc.resolve_revisits(warc.page_records(pages)).where("record_type = 'revisit'").count() == 1


def test_empty_archives_and_scores(spark, tmp_path):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    warc.write_archive(warc.resolve_revisits(warc.page_records(none)), f"{tmp_path}/archive")
    assert warc.record_payloads(warc.read_archive(spark, f"{tmp_path}/archive")).count() == 0
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert language_model.score_documents(docs, model, F.lit(True)).count() == 0
