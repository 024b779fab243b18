"""Turns raw documents into packed training sequences, one stage after another.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps; ``run`` writes every stage's result
to the session's shared folder and hands what was written to the next stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timebill.llm.line_dedup import drop_shared_lines
from timebill.llm.near_dedup import drop_near_duplicates
from timebill.llm.packing import pack_documents
from timebill.llm.quality import score_quality, train_quality
from timebill.llm.queries import GOOD_FROM, SURROGATE_KEY, tokenizer_definition
from timebill.llm.staging import free_name, staged
from timebill.llm.surrogates import replace_personal_data


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality, judged by a model learnt from the labels."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = free_name(docs, "quality_score")
    return score_quality(docs, model, score).filter(F.col(score) >= GOOD_FROM).select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that at least 3 documents share from all but one of them."""
    return _changed(docs, drop_shared_lines)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return drop_near_duplicates(docs).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return _changed(docs, lambda rows: replace_personal_data(rows, SURROGATE_KEY))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences, with their token ids."""
    return pack_documents(docs, tokenizer_definition("byte_bpe_50k.json"), with_ids=True)


def _changed(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` with their texts changed and the number of characters brought up to date.

    Other columns take neutral names meanwhile, as ``change`` may add columns of its own.
    """
    names = {name: name if name in ("doc_id", "text") else f"column{i}" for i, name in enumerate(docs.columns)}
    changed = change(docs.select(*[F.col(f"`{name}`").alias(neutral) for name, neutral in names.items()]))
    if "n_chars" in names:
        changed = changed.withColumn(names["n_chars"], F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*[F.col(neutral).alias(name) for name, neutral in names.items()])


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_common_lines),
    ("near dedup", keep_one_of_copies),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
