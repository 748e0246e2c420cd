"""Lexical search, sequence packing and importance draws against brute force.

All texts are made up for the tests.
"""

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from tributary.llm import importance, lexical, packing

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [(None, "tea no id"), (1, None), (2, ""), (3, " \t\n"), (4, "tea"), (5, "Tea, milk\nand TEA"), (6, "tea milk"),
       (6, "tea milk"), (7, "é▁🎉 \0 tea  milk   end \n\n x "), (8, "w" * 9000), (9, "<|endoftext|> it's 12")]


def texts(seed, n=120):
    rng = random.Random(seed)
    lines = [" ".join(rng.choice(["tea", "milk", "é", "cup"]) + rng.choice(["", "", str(rng.randrange(30))])
                      for _ in range(rng.randrange(1, 12))) for _ in range(40)]
    return ODD + [(20 + i, "\n".join(rng.choices(lines, k=rng.randrange(1, 30)))) for i in range(n)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_search_equals_brute_force(spark, docs, monkeypatch):
    rows = texts(1)
    items = [(1, "Tea milk7 tea"), (2, "é cup3 absent"), (3, None), (4, "absent"), (None, "tea"), (5, "tea"), (5, "milk"), (1, "Tea milk7 tea")]
    counts = [(i, Counter(TERM.findall(lower(t)))) for i, t in rows]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(TERM.findall(lower(text)))
    expected = []
    for item in filter(None, wanted):
        ranked = []
        for doc, c in counts:
            m, score = 10 + (90 * c.total() * n_docs) // length, 0
            for term in wanted[item]:
                df = sum(term in d for _, d in counts)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * c[term] // (1000 * c[term] + 8 * m))
            if doc is not None and score:
                ranked.append((-score, doc))
        expected += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(ranked)[:10])]
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    for entries in (500_000, 10):
        monkeypatch.setattr(lexical, "INDEX_ENTRIES", entries)
        assert sorted(map(tuple, lexical.search(docs(rows), asked).collect())) == expected
    assert lexical.search(docs([]), asked).count() == lexical.search(docs(rows), asked.limit(0)).count() == 0


def fewest(sizes, capacity):
    """Fewest sequences for a handful of pieces, by trying all."""
    states = {()}
    for size in sorted(sizes, reverse=True):
        states = {tuple(sorted([*s[:i], s[i] - size, *s[i + 1:]])) for s in states for i in range(len(s)) if s[i] >= size} | {
            tuple(sorted([*s, capacity - size])) for s in states}
    return min(map(len, states))


def test_dominating_groups_belong_to_a_best_packing():
    for seed in range(300):
        rng = random.Random(seed)
        capacity = rng.choice([10, 20, 31])
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(1, 8))]
        for size in set(sizes):
            group = packing.dominating_group(size, packing._Lengths(Counter(sizes)), capacity)
            if group:
                rest = Counter(sizes) - group
                assert sum(s * n for s, n in group.items()) <= capacity
                assert 1 + fewest(list(rest.elements()), capacity) == fewest(sizes, capacity)
        planned = packing.plan_groups(Counter(sizes), capacity)
        assert sum(n for n, _ in planned) == fewest(sizes, capacity)


def test_packed_sequences_hold_every_token_once(spark, docs):
    rows = texts(2)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    packed = packing.pack(packing.pieces(docs(rows), packing.read_ranks(packing.ranks_path()), 64), 64)
    found = packed.collect()
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.sequences(packed).collect()}
    total, pieces = 0, {}
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert whole[r.sequence_id][r.offset:r.offset + r.length] == ids and len(ids) == r.length
        assert r.length == 64 or r.piece == 0
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, ids))
        total += r.length
    assert sum(map(len, whole.values())) == total and max(map(len, whole.values())) <= 64
    assert len(whole) <= math.ceil(total / 64) + 2
    for doc, text in dict(rows).items():
        copies = sum(i == doc for i, _ in rows)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        starts = [0, *range((len(ids) - 1) % 64 + 1, len(ids), 64)]
        assert sorted(pieces[doc]) == sorted([(n, s, ids[s:e]) for n, (s, e) in enumerate(
            zip(starts, [*starts[1:], len(ids)]))] * copies)
    assert packing.pack(packing.pieces(docs([]), {b"a": 0})).count() == 0


def test_draws_equal_brute_force(spark, docs, monkeypatch):
    rows, items = texts(3), ["tea é7 cup", None, "", "milk\ncup tea", "tea é7 cup"]
    target = spark.createDataFrame([(t,) for t in items], "text string")
    for longest, frequent in ((1, 1000), (3, 20)):
        monkeypatch.setattr(importance, "FREQUENT", frequent)

        def features(text, longest=longest):
            words = TERM.findall(lower(text))
            return [crc32(" ".join(words[i:i + n]).encode()) % 500 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

        s, t = (Counter(itertools.chain(*map(features, each))) for each in ([x for _, x in rows], items))
        gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
        expected, able = [], []
        for doc, text in rows:
            found, score = features(text), None
            weight = sum(gain[b] for b in found)
            if doc is not None:
                luck = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
                score = weight + math.floor(-1000 * math.log(-math.log((luck + 0.5) / 2**32)))
            expected.append((doc, len(found), weight, score))
            if len(TERM.findall(lower(text))) >= 20:
                able.append((-score, doc))
        drawn = {doc: rank + 1 for rank, (_, doc) in enumerate(sorted(able)[:len(able) // 4])}
        got = importance.draw(docs(rows), target, 25, longest, 500).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(str((*e, drawn.get(e[0]))) for e in expected)
    assert importance.draw(docs([]), target).count() == 0 and importance.draw(docs(rows), target.limit(0)).count() == len(rows)
