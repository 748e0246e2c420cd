"""Every stage of the pipeline on odd rows, all made up for the test."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, secrets string"
KEY = "AKIA" + "QWERTYUIOP123456"


def rows():
    rng = random.Random(10)
    good = [(i, " ".join(rng.choice(["tea", "milk", "cup", "pot"]) + str(rng.randrange(40)) for _ in range(50)), f"s{i % 3}") for i in range(100, 160)]
    bad = [(i, " ".join([rng.choice("xyz") * 4 + "!!" + str(i)] * 40), "s1") for i in range(200, 240)]
    odd = [(1, None, None), (2, "", "s0"), (3, good[0][1], "s0"), (3, good[0][1], "s0"), (None, good[1][1], None), (4, f"key {KEY} and tea1 milk2", None)]
    return [(i, t, None, s, None if t is None else len(t), "mine") for i, t, s in good + bad + odd]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(rows(), SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in [*range(100, 160), *range(200, 240)]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


def ids(frame):
    return sorted((r.doc_id for r in frame.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_rejected_documents_go(spark, docs, folder):
    kept = pipeline.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns and set(range(100, 160)) <= set(ids(kept))
    assert not set(range(200, 240)) & set(ids(kept))


def test_one_document_of_each_group_stays(spark, docs, folder):
    kept = pipeline.drop_near_copies(spark, docs, folder)
    left = ids(kept)
    # 3 has the text of 100; 1 and 2 have no words; the row without an id stays.
    assert kept.columns == docs.columns and left.count(3) == 1 and left.count(None) == 1 and 1 in left
    assert 100 not in left and 2 not in left and set(range(102, 160)) <= set(left)


def test_secrets_are_masked_and_own_columns_stay(spark, docs, folder):
    masked = pipeline.hide_secrets(spark, docs, folder)
    found = {r.doc_id: r for r in masked.collect()}
    assert masked.columns == docs.columns and masked.count() == docs.count() and found[1].text is None
    assert found[4].text == "key [SECRET] and tea1 milk2" and found[4].n_chars == len(found[4].text) and found[4].secrets == "mine"


def test_mix_takes_documents_of_every_source(spark, docs, folder):
    mixed = pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns and {r.source for r in mixed.select("source").distinct().collect()} == {None, "s0", "s1", "s2"}
    taken = ids(mixed)
    assert max(taken.count(i) for i in taken if i != 3) <= 3 and not {1, 2} & set(taken)


def test_all_stages_run_and_bear_an_empty_table(spark, docs, folder):
    encoded = pipeline.run(spark, folder)
    assert encoded.count() and {"doc_id", "pieces"} <= set(encoded.columns)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
