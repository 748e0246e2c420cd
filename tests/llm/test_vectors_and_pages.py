"""Vector, page and archive operators on small made-up rows."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tributary.llm import extraction, fixity, topk, vectors
from tributary.llm.shared import connected_components

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def _rows():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 8))
    near = np.concatenate([base + 0.05 * rng.normal(size=base.shape) for _ in range(8)])
    odd = [(200, None, 1, "x"), (201, [0.0] * 8, 1, "x"), (202, [1.0, None] + [0.0] * 6, 1, "x"),
           (203, [math.nan] * 8, 1, "x"), (None, [1.0] * 8, 1, "x"), (204, [1.0] * 8, None, "x")]
    copies = [(300 + i, [1.0] * 8, 2, "x") for i in range(5)]
    return [(i, v.tolist(), i % 2, "x") for i, v in enumerate(near)] + odd + copies


def test_top_k_equals_brute_force(spark):
    frame = spark.createDataFrame(_rows(), SCHEMA)
    rows = [(r.vec_id, np.floor(1024 * np.array(r.embedding, float))) for r in frame.collect()
            if r.vec_id is not None and r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    for k in (7, 500):
        got = {}
        for r in topk.top_k(frame, F.col("vec_id") % 10 == 0, k).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert got == {i: sorted((-int(v @ w), j) for j, w in rows if j != i)[:k] for i, v in rows if i % 10 == 0}


def test_top_k_in_several_blocks(spark, monkeypatch):
    frame = spark.createDataFrame(_rows(), SCHEMA)
    asked = F.col("vec_id") % 3 == 0
    whole = set(topk.top_k(frame, asked, 5).collect())
    for name, rows in (("BLOCK_ROWS", 20), ("ASKING_ROWS", 9)):
        monkeypatch.setattr(topk, name, rows)
    assert set(topk.top_k(frame, asked, 5).collect()) == whole and whole
    assert not topk.top_k(frame.limit(0), asked, 5).count()


def test_queries_scored_a_few_at_a_time(monkeypatch):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"vec_id": [*range(7), *range(30)], "is_query": [True] * 7 + [False] * 30, "low": -100,
                         "step": 3, "vector": list(rng.integers(-5, 5, (37, 4)).astype(float))})
    whole = topk._select(4)(rows), topk._count(4)(rows)
    monkeypatch.setattr(topk, "ROWS_AT_ONCE", 2)
    assert len(whole[0]) == 28 and all(a.equals(b) for a, b in zip(whole, (topk._select(4)(rows), topk._count(4)(rows))))


def test_components_of_hubs_chains_and_pairs(spark):
    rng = np.random.default_rng(7)
    hub = [(5000, i) for i in range(1, 3000)]
    chain = [(i, i + 1) for i in range(10_000, 10_060)]
    loose = [(int(a), int(b)) for a, b in rng.integers(20_000, 21_000, (600, 2))]
    edges = hub + chain + loose + loose[:20]
    smallest = {}
    for a, b in edges:
        if a != b:
            smallest |= {a: smallest.get(a, a), b: smallest.get(b, b)}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a != b and smallest[a] != smallest[b]:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
                changed = True
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert len(got) == len(smallest) and dict(map(tuple, got)) == smallest


def test_vector_links_equal_brute_force(spark):
    frame = spark.createDataFrame(_rows(), SCHEMA)
    unit = {r.vec_id: (np.array(r.embedding, float) / np.linalg.norm(r.embedding), r.label) for r in frame.collect()
            if None not in (r.vec_id, r.label) and r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)
            and any(r.embedding)}
    links = {i: {j for j, (w, m) in unit.items() if j != i and m == l and v @ w >= 0.93} for i, (v, l) in unit.items()}
    for r in vectors.similar_vectors(frame, 0.93).collect():
        reached, todo = {r.vec_id}, [r.vec_id]
        while todo:
            fresh = links.get(todo.pop(), set()) - reached
            reached |= fresh
            todo += fresh
        assert (r.n_links, r.component_id) == (len(links.get(r.vec_id, ())), min(reached, default=None) if r.vec_id is not None else None)


def test_main_text_without_the_frame(spark):
    frame = "<div>Site news today</div>{}<div>All rights kept</div>"
    pages = spark.createDataFrame([
        (1, "http://h.example/a/1", "<nav>Menu</nav><article><h1>Tea &amp; milk</h1><p>One<br>two<p>three"
                                    "<div class='comments'>me too</div></article><footer>end</footer>"),
        (2, "http://h.example/b/1", frame.format("<p>First story</p>")),
        (3, "http://h.example/b/2", frame.format("<p>Second <b>st</b>ory</p>")),
        (4, None, "<p>alone</p><script>var a='<p>x</p>'</script>"), (5, "http://h.example/c", None), (5, "http://h.example/c", None)],
        "page_id int, url string, html string")
    got = {r.page_id: r.main_text for r in extraction.with_main_text(pages).collect()}
    assert got == {1: "Tea & milk One two three", 2: "First story", 3: "Second story", 4: "alone", 5: ""}


def test_wrappers_named_after_a_frame_keep_the_article():
    page = "<div class='has-sidebar'><article><div class='entry-header'><h1>Title</h1></div>{}</article><div class='sidebar'>x</div></div>"
    assert extraction.main_text(page.format("<p>Text</p>"), set()) == "Title Text"
    assert extraction.main_text(page.format("<div class='wide share'>Post it</div>"), set()) == "Title"


def test_the_nearest_page_decides_what_markup_leaves_open(spark):
    """Pages made up for the test, without an article element: frames differ between hosts and folders."""
    frames = {"a": "<div class='site-top'>{0} daily</div><p>{1}</p><div>Mail {0}</div>", "b": "<p>{0} shop</p><p>{1}</p><p>Cart</p><p>Cart</p>"}
    rows = [(n, f"https://{host}.example/{folder}/{i}", frames[host].format(host + folder, f"Story {n} of {host}"))
            for n, (host, folder, i) in enumerate((h, f, i) for h in "ab" for f in "xy" for i in range(5))]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.main_text for r in extraction.with_main_text(pages).collect()}
    assert got == {n: f"Story {n} of {url[8]}" for n, url, _ in rows}


def test_common_lines_are_longest():
    rng = np.random.default_rng(7)
    for n, m, kinds in [(0, 1, 1), (5, 5, 1), (6, 9, 2), (12, 10, 3), (15, 15, 6)] * 20:
        a, b = rng.integers(kinds, size=n).tolist(), rng.integers(kinds, size=m).tolist()
        table = np.zeros((n + 1, m + 1), int)
        for i in range(n):
            for j in range(m):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        found = extraction.common_lines(a, b)
        assert len(found) == table[n, m] and all(a[i] == b[j] for i, j in found)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(found, found[1:]))
    assert len(extraction.common_lines([1, *[0] * 20_000], [2, *[0] * 20_000, 3])) == 20_000


def test_audit_finds_exactly_the_damage(spark):
    rows = [(f"f{i % 2}", i * 40_000, f"record {i}".encode()) for i in range(100)]
    other = [r for r in rows if r[1] != 80_000]
    other[50] = (*other[50][:2], b"changed")
    other += [("f0", 9_000_000, b"new"), (None, 1, b"x")]
    frames = [spark.createDataFrame(x, "archive string, offset bigint, record binary") for x in (rows, other)]
    assert sorted(map(tuple, fixity.audit(*frames).collect())) == sorted([
        ("f0", 80_000, "missing"), (*other[50][:2], "changed"), ("f0", 9_000_000, "extra")])
    assert fixity.audit(frames[0], frames[0]).count() == fixity.audit(frames[0].limit(0), frames[0].limit(0)).count() == 0
