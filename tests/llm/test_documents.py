"""Document operators against brute force, exact round trips and held-out accuracy.

All texts, secrets included, are made up for the tests.
"""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from tributary.llm import mixing, pieces, quality, repeats, secrets, simhash

ODD = [(None, "no id"), (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "Same words here again"),
       (6, "same WORDS here again"), (6, "same WORDS here again"), (7, "é ▁   🎉\0"), (8, "w" * 5000)]


def sentence(rng, words):
    return " ".join(rng.choice(["ab", "cd", "ef", "gh", "ij", "kl"]) + str(rng.randrange(50)) for _ in range(words))


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_every_set_of_positions_is_absent_from_a_mask(radius):
    masks = simhash.covering_masks(16, radius)
    for positions in itertools.combinations(range(16), radius):
        assert any(all(not mask >> p & 1 for p in positions) for mask in masks)


def test_near_copies_equal_brute_force(spark, docs):
    rng = random.Random(1)
    texts = list(ODD)
    for i in range(20, 80, 3):
        base = sentence(rng, 300)
        texts += [(i, base), (i + 1, base + " more"), (i + 2, sentence(rng, 40))]
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_copies(docs(texts), 3).collect()}

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if words else 0

    prints = [(i, plain(t)) for i, t in texts]
    group = list(range(len(prints)))
    for _ in prints:
        for a, b in itertools.combinations(range(len(prints)), 2):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    for n, (i, value) in enumerate(prints):
        ids = [prints[m][0] for m in range(len(prints)) if group[m] == group[n] and prints[m][0] is not None]
        assert got[i, value - (value >> 63 << 64)] == min(ids, default=None)


def test_repeats_equal_brute_force(spark, docs, monkeypatch):
    rng = random.Random(2)
    passage = sentence(rng, 30)
    texts = [*ODD, *[(i, f"{sentence(rng, 15)} {passage} {sentence(rng, 9)}") for i in range(20, 40)], (50, "a " * 60)]
    windows = {}
    for i, text in texts:
        words = (text or "").encode().split()
        for at in range(len(words) - 11):
            if i is not None:
                windows.setdefault(tuple(words[at:at + 12]), set()).add(i)
    for crowded in (2000, 1):
        monkeypatch.setattr(repeats, "CROWDED", crowded)
        for r in repeats.without_repeats(docs(texts), 12).collect():
            words = next((t or "").encode().split() for i, t in texts if i == r.doc_id)
            gone = {at + k for at in range(len(words) - 11) for k in range(12)
                    if r.doc_id is not None and min(windows[tuple(words[at:at + 12])]) < r.doc_id}
            assert (r.n_words, r.n_removed) == (len(words), len(gone))
            assert r.kept.encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)


def test_a_line_repeated_in_one_document_is_opened_once(spark, docs, monkeypatch):
    """Lines made up for the test; the earlier document holds the middle of the repeated one."""
    rng = random.Random(9)
    line = sentence(rng, 60)
    inner = " ".join(line.split()[10:45])
    search = repeats._search_shard
    sizes = spark.sparkContext.accumulator(0)

    def counting(window):
        plain = search(window)

        def counted(rows):
            sizes.add(len(rows))
            return plain(rows)
        return counted

    monkeypatch.setattr(repeats, "_search_shard", counting)
    rows = {r.doc_id: r for r in repeats.without_repeats(docs([(1, inner), (2, "\n".join([line] * 20_000))]), 30).collect()}
    assert (rows[1].n_removed, rows[2].n_removed) == (0, 35 * 20_000)
    assert sizes.value < 100


def test_secrets_are_found_and_masked(spark, docs):
    key = "AKIA" + "ABCDEFGH12345678"
    texts = [*ODD, (20, f"é {key} and token: 'abcdef-123456' end"), (21, "token=secret: abcdefghijklmnop"),
             (22, "key Zq8xW3vKp0RtY7uLmN2b here"), (23, "internationalization of identifiers")]
    samples = spark.createDataFrame(
        [("".join(random.Random(i).choices(secrets.ALPHABET[:62], k=30)), 1) for i in range(300)]
        + [(w, 0) for w in ["internationalization", "identifiers", "organization", "configuration", "settings"]] * 20,
        "token string, is_random int")
    model = secrets.train(samples)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.with_secrets(docs(texts), model).collect()}
    assert found[20] == [(1, 2, 22), (0, 27, 48)] and all(kind == 3 for kind, _, _ in found[21]) and found[22] == [(3, 4, 24)]
    assert found[23] == [] and found[1] == []
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs(texts), model).collect()}
    assert masked[20] == "é [SECRET] and [SECRET]' end" and masked[1] is None and masked[23] == texts[-1][1]


def test_long_tokens_and_many_secrets_take_linear_time(spark, docs):
    rng = random.Random(6)
    token = "".join(rng.choices(secrets.ALPHABET[:62], k=1_000_000))
    many = " ".join(f"{rng.getrandbits(80):020x}" for _ in range(3000))
    samples = spark.createDataFrame([(token[i:i + 40], 1) for i in range(0, 8000, 40)]
                                    + [(w, 0) for w in ["internationalization", "configuration"] * 50], "token string, is_random int")
    made = docs([(1, f"see {token} end"), (2, many)]).withColumnRenamed("score", "secrets")
    masked = secrets.mask_secrets(made, secrets.train(samples))
    assert masked.columns == made.columns
    assert {r.doc_id: r.text for r in masked.collect()} == {1: "see [SECRET] end", 2: " ".join(["[SECRET]"] * 3000)}


def test_mix_is_near_its_targets_and_repeatable(spark, docs):
    rng = random.Random(3)
    made = docs([*ODD, *[(i, sentence(rng, rng.randrange(900))) for i in range(20, 90)]])
    rows = mixing.mix(made).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(made).collect())) and len(rows) == made.count()
    assert all(r.taken <= 3 * r["size"] for r in rows)
    source = {r.doc_id: r.source for r in made.collect()}
    for name in set(source.values()):
        mixed = [r for r in rows if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in mixed) - mixed[0].target) <= 3 * mixing.BLOCK_WORDS


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 1000), (None, 0)], "source string, size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 30.0, "b": pytest.approx(1480 * 2 / 3), "c": pytest.approx(1480 / 3), None: 0.0}


def test_sampled_pieces_decode_to_the_text_and_repeat(spark, docs):
    model = pieces.PieceModel(pieces.model_path())
    made = docs(ODD)
    encoded = pieces.encode(made, model, ["doc_id", "text"], lossless="same")
    rows = encoded.withColumn("back", pieces.decode(encoded["pieces"], model)).collect()
    assert all(r.back == r.text and r.same for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, encoded.withColumn("back", encoded["text"]).collect()))
    drawn = pieces.segment(["theater"] * 200, np.arange(200), model)
    assert len({tuple(d) for d in drawn}) > 3


def test_quality_is_learned_and_every_text_scored(spark, docs):
    rng = random.Random(4)
    good = [(i, sentence(rng, 60)) for i in range(100, 200)]
    bad = [(i, " ".join([rng.choice("xyz") * 3 + "!!"] * 40)) for i in range(200, 300)]
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(100, 300) if i % 5], "doc_id bigint, label int")
    made = docs([*ODD, *good, *bad])
    scores = {r.doc_id: r.quality for r in quality.with_quality(made, quality.train(made, labels), "quality").collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= quality.THRESHOLD) == (i < 200) for i in range(100, 300, 5))


def test_empty_tables(spark, docs):
    none = docs([])
    model = quality.train(none, spark.createDataFrame([], "doc_id bigint, label int"))
    assert quality.with_quality(none, model, "q").count() == 0
    assert simhash.near_copies(none, 3).count() == mixing.mix(none).count() == repeats.without_repeats(none).count() == 0
    assert secrets.mask_secrets(none, secrets.train(secrets.samples_from(none))).count() == 0
