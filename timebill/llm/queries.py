"""The text operators applied to whole tables: each query takes a session and a folder of tables.

Paths of tokenizer definitions default to the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timebill.llm.fingerprints import fingerprint_edits
from timebill.llm.labelled import id_remainder
from timebill.llm.line_dedup import drop_shared_lines
from timebill.llm.near_dedup import near_duplicates
from timebill.llm.packing import pack_documents
from timebill.llm.quality import score_quality, train_quality
from timebill.llm.shingle_join import join_similar
from timebill.llm.staging import staged
from timebill.llm.suffix_dedup import drop_repeats
from timebill.llm.surrogates import replace_personal_data
from timebill.llm.top_k import floor_scaled, top_k
from timebill.llm.toxicity import score_toxicity, train_toxicity
from timebill.llm.vector_codes import books_digest, compress_vectors, with_group_error
from timebill.llm.word_bpe import encode_words, word_lexicon

TOXIC_FROM = 0.5
GOOD_FROM = 0.7
SURROGATE_KEY = "corpus"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON definition of a tokenizer, read once on the driver and sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, with its toxic spans; a fifth of the documents is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    chain = train_toxicity(docs, labels.filter(id_remainder(F.col("doc_id"), 5) != 0))
    return score_toxicity(docs, chain).select(
        "doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every 50th vector."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", floor_scaled(F.col("embedding")).alias("vec"))
    return top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What dropping lines that at least 3 documents share leaves of every document."""
    return drop_shared_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a quarter of the documents is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = train_quality(docs, labels.filter(id_remainder(F.col("doc_id"), 4) != 2))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents tokenized and packed into training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_definition("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it is the one to keep."""
    return near_duplicates(_table(spark, folder, "documents"))


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs, definition = _table(spark, folder, "documents"), tokenizer_definition("word_bpe_49k.json")
    return encode_words(docs, definition, word_lexicon(docs, definition)).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every passage of 50 bytes that an earlier document holds leaves of every document."""
    return drop_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how alike they are."""
    return fingerprint_edits(_table(spark, folder, "documents")).select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return replace_personal_data(_table(spark, folder, "documents"), SURROGATE_KEY).select("doc_id", "text", "n_replaced")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as 8 codebook entries, with the error that this makes for the vector and for its label."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "label", floor_scaled(F.col("embedding"), 4096).alias("vec"))
    codes, books = compress_vectors(vectors)
    digits = F.transform("codes", lambda code: F.lower(F.lpad(F.hex(code), 2, "0")))
    return with_group_error(staged(codes, "codes"), "label", "label_error").select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))


def joined_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with nearly equal four-word shingles that each document belongs to."""
    return join_similar(_table(spark, folder, "documents"))
