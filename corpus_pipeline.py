"""Documents prepared for language-model training, stage by stage.

Each stage takes (spark, docs, source_dir) and returns a DataFrame; ``run``
writes it as Parquet to the shared folder and gives it to the next stage.  All
but the last stage return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import mixing, pieces, quality, queries, secrets, simhash
from tributary.llm.shared import read, stored


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Rows with a NULL or empty text are scored like any other; repeated rows stay.
    """
    model = queries.quality_model(spark, source_dir, docs)
    return quality.with_quality(docs, model, "_score").where(
        F.col("_score") >= quality.THRESHOLD).drop("_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    All texts without words, NULL ones included, are one group; of rows that
    share an id one stays, and rows without an id all stay.
    """
    return simhash.keep_one_per_group(docs, queries.SHINGLE_WORDS)


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask the secrets in every text and count its characters again; a NULL text stays NULL."""
    masked = secrets.mask_secrets(docs, secrets.train(secrets.samples_from(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights.

    Rows without words or without an id are never taken; a NULL source is one like any other.
    """
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Turn every text into the ids of a sampled segmentation; a NULL text has none."""
    return pieces.encode(docs, pieces.PieceModel(pieces.model_path()), ["doc_id", "source"])


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of ``source_dir`` after all stages."""
    docs = read(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, source_dir), f"stage-{number}")
    return docs
