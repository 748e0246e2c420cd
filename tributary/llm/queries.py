"""The collection operators applied to the stored tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import (
    extraction,
    importance,
    lexical,
    mixing,
    packing,
    pieces,
    quality,
    repeats,
    secrets,
    simhash,
    topk,
    vectors,
)
from tributary.llm.shared import read

SHINGLE_WORDS = 3
"""Words in a shingle of the SimHash fingerprints."""


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of the documents that no model is trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_model(spark: SparkSession, source_dir: str, docs: DataFrame) -> quality.QualityModel:
    """Model of the ``quality`` labels, trained without the held-out documents."""
    labels = read(spark, source_dir, "labels").where(~held_out())
    return quality.train(docs, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, with the decision at the threshold."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    scored = quality.with_quality(docs, quality_model(spark, source_dir, docs))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-copy group of every document."""
    groups = simhash.near_copies(read(spark, source_dir, "documents"), SHINGLE_WORDS)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts per known format, and the spans as text."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    found = secrets.with_secrets(docs, secrets.train(secrets.samples_from(docs)))
    names = F.array(*[F.lit(k) for k in [*secrets.KINDS, "random"]])
    known = F.filter("secrets", lambda s: s["kind"] < len(secrets.KINDS))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(secrets.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that a mix of all sources by weight takes."""
    return mixing.mix(read(spark, source_dir, "documents"))


def sampled_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the same text."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    model = pieces.PieceModel(pieces.model_path())
    encoded = pieces.encode(docs, model, lossless="lossless")
    return encoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "lossless")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector."""
    rows = read(spark, source_dir, "embeddings")
    return topk.top_k(rows, F.coalesce(F.col("vec_id") % 100 == 0, F.lit(False)), 10)


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of the vectors of equal label with a cosine of 0.93 or more."""
    return vectors.similar_vectors(read(spark, source_dir, "embeddings"), 0.93)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document left after passages of earlier documents are removed."""
    cleaned = repeats.without_repeats(read(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page, with its number of characters."""
    pages = extraction.with_main_text(read(spark, source_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))


def best_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical.search(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"), 10)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document, or piece of a long one, in the training sequences."""
    cut = packing.pieces(read(spark, source_dir, "documents"), packing.read_ranks(packing.ranks_path()))
    # Packing needs no ids, so only their checksum is stored.
    return packing.pack(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return importance.draw(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
