"""What the queries over stored tables return, column by column, on small tables made up for the tests."""

import hashlib
import os
import re
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tributary.llm import queries

TEXTS = {
    0: None, 1: "", 2: 'token = "abcdefghijkl-1" and AKIAABCDEFGHIJ1234, 0123456789abcdef0', 3: "api_key:" + "0" * 20 + " ffffffffffffffff",
    4: "Secret: short password=abcdefghijklé pass", 5: "é\U0001F389 AKIA" + "Z" * 14 + " AKIA" + "Z" * 13, 6: "plain words only, three of them",
    7: "plain words only, three of them", **{i: " ".join(f"w{i % 3}x{k}" for k in range(60 + i)) for i in range(8, 30)}}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "documents": ([(i, t, f"s{i % 3}") for i, t in TEXTS.items()], "doc_id bigint, text string, source string"),
        "labels": ([(i, i % 2) for i in TEXTS], "doc_id bigint, quality int"),
        "benchmark": ([(1, "plain w1x3"), (2, None)], "item_id bigint, text string"),
        "pages": ([(1, "http://h.example/1", "<article>Té &lt;</article>"), (2, None, None)], "page_id bigint, url string, html string"),
        "embeddings": ([(i, [float(i % 7), 1.0, 0.1 * i], i % 2) for i in range(205)], "vec_id bigint, embedding array<float>, label int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def by_id(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


def test_secret_spans(spark, folder):
    patterns = {"assign": r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|"
                          r"[aA][pP][iI]_?[kK][eE][yY])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}
    least = {"assign": 12, "access": 18, "hex": 16}
    got = by_id(queries.secret_spans(spark, folder))
    assert got.keys() == TEXTS.keys()
    for i, text in TEXTS.items():
        spans = sorted((m.start(), n, m.end()) for n, (kind, p) in enumerate(patterns.items())
                       for m in re.finditer(p, text or "") if len(m[1]) >= least[kind])
        names = ",".join(f"{[*patterns][n]}:{a}:{b}" for a, n, b in spans)
        assert [got[i][f"n_{k}"] for k in patterns] == [sum(n == k for _, n, _ in spans) for k in range(3)]
        assert got[i].base_sha256 == hashlib.sha256(names.encode()).hexdigest()
        assert [s for s in got[i].spans.split(",") if s and not s.startswith("random")] == [s for s in names.split(",") if s]
    assert sum(r.n_assign + r.n_access + r.n_hex for r in got.values()) == 8


def test_document_columns(spark, folder):
    prints = by_id(queries.near_copy_groups(spark, folder))
    assert prints[0].fingerprint == prints[1].fingerprint == "0" * 16 and prints[1].component_id == 0
    assert re.fullmatch("[0-9a-f]{16}", prints[6].fingerprint) and prints[7].component_id == 6
    left = by_id(queries.documents_without_repeats(spark, folder))
    words = {i: (t or "").split() for i, t in TEXTS.items()}
    for i, row in left.items():
        repeated = min(len(words[i - 3]), len(words[i])) if i > 10 else 0
        assert (row.n_words, row.n_removed) == (len(words[i]), repeated)
        assert row.kept_sha256 == hashlib.sha256(" ".join(words[i][repeated:]).encode()).hexdigest()
    mixed = by_id(queries.source_mix(spark, folder))
    assert all(r["size"] == len(words[i]) and r.taken <= 3 * r["size"] for i, r in mixed.items())
    assert all(r.source_size == sum(len(w) for j, w in words.items() if j % 3 == i % 3) for i, r in mixed.items())
    scored = by_id(queries.document_quality(spark, folder))
    assert all(r.held_out == (crc32(str(i).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for i, r in scored.items())
    sampled = by_id(queries.sampled_pieces(spark, folder))
    assert all(r.lossless or TEXTS[i] is None for i, r in sampled.items())


def test_search_and_packing_columns(spark, folder):
    ranked = queries.best_documents(spark, folder).collect()
    assert {r.item_id for r in ranked} == {1} and sorted(r["rank"] for r in ranked) == list(range(1, len(ranked) + 1))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, row in by_id(queries.packed_sequences(spark, folder)).items():
        ids = np.array([*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.piece, row.start, row.length, row.ids_crc32) == (0, 0, len(ids), crc32(ids.tobytes()))
    drawn = by_id(queries.benchmark_like_documents(spark, folder))
    assert sum(r["rank"] is not None for r in drawn.values()) == 2 and drawn[0].weight == 0


def test_page_and_vector_columns(spark, folder):
    pages = by_id(queries.page_texts(spark, folder), "page_id")
    assert [(r.url, r.text, r.n_chars) for r in (pages[1], pages[2])] == [("http://h.example/1", "Té <", 4), (None, "", 0)]
    assert {(r.query_id, r["rank"]) for r in queries.nearest_vectors(spark, folder).collect()} == {
        (q, n) for q in (0, 100, 200) for n in range(1, 11)}
    linked = by_id(queries.near_duplicate_vectors(spark, folder), "vec_id")
    assert len(linked) == 205 and all(r.kept == (i == r.component_id) for i, r in linked.items())
