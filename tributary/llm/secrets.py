"""Secrets in texts: known formats, and random strings told from identifiers.

Known formats are regular expressions.  Beyond them, every long token is read
by two character Markov models, one trained on random strings and one on
ordinary identifiers; where the log-likelihood ratio speaks clearly for the
first, the token is reported too.  All of it runs as Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUE = r"[A-Za-z0-9+/_.=-]"
KEYWORD = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

KINDS: dict[str, tuple[str, str]] = {
    "assign": (f"{KEYWORD}({VALUE}+)", f"{KEYWORD}{VALUE}{{12,}}"),
    "access": ("(AKIA[A-Z0-9]{14,})", "AKIA[A-Z0-9]{14}"),
    "hex": ("([0-9a-f]{16,})", "[0-9a-f]{16}"),
}
"""Per kind: the pattern, its value in group 1, and a test that any text with a find passes."""

MIN_VALUE = 12
"""A value after a keyword counts from this many characters."""

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
TOKEN = "([A-Za-z0-9+/_=-]{16,})"
MIN_RATIO = 15.0
"""Log-likelihood ratio (natural) from which a token counts as random."""

MASK = "[SECRET]"


CHUNK = 256
"""Matches gathered before they are set down: appending copies an array, so it stays short."""


def find(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` from left to right: array of start, end, value (group 1).

    The pieces between the matches and the matches themselves alternate, so
    the positions are sums of their lengths, in code points.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("value"))
    spans = "array<struct<start:int,end:int,value:string>>"
    none, nothing = F.array().cast(spans), F.array().cast(f"array<{spans}>")

    def step(seen: Column, part: Column) -> Column:
        start = seen["end"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        full = F.size(seen["found"]) == CHUNK
        return F.when(part["match"].isNull(), seen).otherwise(F.struct(
            end.alias("end"),
            F.when(full, F.array_append(seen["done"], seen["found"])).otherwise(seen["done"]).alias("done"),
            F.when(full, F.array(span)).otherwise(F.array_append(seen["found"], span)).alias("found")))

    start = F.struct(F.lit(0).alias("end"), nothing.alias("done"), none.alias("found"))
    return F.aggregate(parts, start, step, lambda seen: F.flatten(F.array_append(seen["done"], seen["found"])))


def _kind_spans(text: Column, kind: int, pattern: str, test: str) -> Column:
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    found = F.transform(
        F.filter(find(text, pattern), lambda s: F.length(s["value"]) >= MIN_VALUE),
        lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"),
                           s["end"].alias("end"), s["value"].alias("value")))
    return F.when(text.rlike(test), found).otherwise(none)


def known_secrets(text: Column) -> Column:
    """Spans of all known formats, by start and kind."""
    return F.array_sort(F.concat(*[_kind_spans(text, k, pattern, test)
                                   for k, (pattern, test) in enumerate(KINDS.values())]))


@dataclass
class RandomnessModel:
    """Log-likelihood ratio of every pair of neighbouring characters."""

    weights: np.ndarray

    def ratio(self, token: Column) -> Column:
        size = len(ALPHABET)
        table = F.split(F.lit(",".join(f"{w:.4f}" for w in self.weights.ravel())), ",").cast("array<double>")

        def step(seen: Column, character: Column) -> Column:
            code = F.instr(F.lit(ALPHABET), character) - 1
            weight = F.when(seen["last"] < 0, F.lit(0.0)).otherwise(F.get(table, seen["last"] * size + code))
            return F.struct(code.alias("last"), (seen["total"] + weight).alias("total"))

        return F.aggregate(F.split(token, ""), F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("total")), step,
                           lambda seen: seen["total"])


def train(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models to labelled samples: columns token and is_random.

    Pairs of characters are counted by Spark; the driver receives at most one
    count per pair and label, whatever the number of samples.
    """
    pairs = samples.where("length(token) > 1").select("is_random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("token") - 1),
        lambda i: F.substring(F.col("token"), i, F.lit(2)))).alias("pair"))
    counts = np.zeros((2, len(ALPHABET), len(ALPHABET)))
    inside = pairs.where(F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$"))
    for row in inside.groupBy("is_random", "pair").count().collect():
        counts[int(row["is_random"]), ALPHABET.index(row["pair"][0]), ALPHABET.index(row["pair"][1])] += row["count"]
    # Pairs never seen are as likely as their second character is anywhere.
    single = counts.sum(axis=1, keepdims=True) + 0.5
    counts += 5 * single / single.sum(axis=2, keepdims=True)
    chance = np.log(counts / counts.sum(axis=2, keepdims=True))
    return RandomnessModel(chance[1] - chance[0])


def samples_from(docs: DataFrame, ordinary_documents: int = 2000) -> DataFrame:
    """Labelled samples from the texts themselves.

    Random: the values of all known secrets.  Ordinary: the tokens of at least
    four characters outside them, in up to ``ordinary_documents`` documents
    chosen by a hash of their id.
    """
    values = docs.select(F.explode(known_secrets(F.col("text"))).alias("s"))
    some = docs.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(ordinary_documents)
    tokens = docs.join(F.broadcast(some), "doc_id", "left_semi").select(F.explode(
        F.regexp_extract_all("text", F.lit("([A-Za-z0-9+/_=-]{4,})"), F.lit(1))).alias("token"))
    ordinary = tokens.where(~F.col("token").rlike("|".join(test for _, test in KINDS.values())))
    return (values.select(F.col("s.value").alias("token"), F.lit(1).alias("is_random"))
                  .unionAll(ordinary.select("token", F.lit(0).alias("is_random"))))


def with_secrets(docs: DataFrame, model: RandomnessModel, name: str = "secrets") -> DataFrame:
    """Add ``name``: spans (start, kind, end, value) by start; none for a NULL text.

    ``kind`` is the position in ``KINDS``; tokens found by the models come
    last (``len(KINDS)``) and never overlap a known secret.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    tokens = _kind_spans(text, len(KINDS), TOKEN, TOKEN)
    found = docs.withColumn("_known", known_secrets(text))
    random = F.filter(tokens, lambda t: ~F.exists(
        "_known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))
        & (model.ratio(t["value"]) >= MIN_RATIO))
    return found.withColumn(name, F.array_sort(F.concat("_known", random))).drop("_known")


def mask_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Documents with every secret in their text replaced by ``MASK``."""
    found = with_secrets(docs, model, "_secrets")

    def step(done: Column, span: Column) -> Column:
        before = F.substring("text", done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] >= done["at"], F.struct(
            span["end"].alias("at"), F.concat(done["text"], before, F.lit(MASK)).alias("text"))
        ).otherwise(F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text")))

    masked = F.aggregate("_secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                         lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text"))))
    text = F.when(F.size("_secrets") > 0, masked).otherwise(F.col("text"))
    return found.withColumn("text", text).drop("_secrets")
