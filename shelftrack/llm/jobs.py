"""Each operator of this subpackage on the tables of a data folder.

Every function takes a session and a data folder, reads the whole table and
returns one row per document, vector or piece, with digests in place of texts
and token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.llm import (
    byte_bpe,
    fill_in_middle,
    language_id,
    near_documents,
    near_passages,
    near_vectors,
    packing,
    personal_data,
    quality_rules,
    repeated_passages,
    sentence_pieces,
)
from shelftrack.sources.tables import table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_file())
    packed = packing.pack_documents(_documents(spark, data_dir), ranks)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return the number of ids and digests of both."""
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_file())
    encoded = byte_bpe.encode(_documents(spark, data_dir), "doc_id", "text", ranks)
    return byte_bpe.decode(encoded, "ids", ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _language_model(documents: DataFrame) -> language_id.LanguageModel:
    """Fitted on labelled documents outside the held-out third."""
    return language_id.fit_on_sample(documents.where(~_held_out()), "text", "lang", ["doc_id"])


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a classifier that never saw the held-out third."""
    documents = _documents(spark, data_dir)
    found = language_id.identify(documents.select("doc_id", "text"), "text", _language_model(documents))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate personal data in every document; ``spans`` also lists what only the model finds."""
    documents = _documents(spark, data_dir).select("doc_id", "text")
    found = personal_data.find_personal_data(documents, "text", personal_data.train_on_sample(documents, "text"))
    ruled = F.filter("spans", lambda s: s["by_rule"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter(ruled, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")),
        F.sha2(listed(ruled), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by 75 % of their union or more."""
    return near_documents.near_document_groups(_documents(spark, data_dir))


def near_passages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 words or more that documents share, exactly or nearly."""
    return near_passages.near_passages(_documents(spark, data_dir))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings whose cosine is 0.95 or more."""
    return near_vectors.near_vector_groups(spark.read.parquet(table_path(data_dir, "embeddings")))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document."""
    return quality_rules.judge(_documents(spark, data_dir))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 200 bytes that occur elsewhere from every document."""
    cleaned = repeated_passages.remove_repeated_passages(_documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange every document for filling in its middle, and restore it again."""
    made = fill_in_middle.fill_in_middle(_documents(spark, data_dir).select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restore("output", "form"), 256).alias("restored_sha256"))


def encode_and_decode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the SentencePiece model, decode the ids, and return the number of ids and digests of both."""
    model = sentence_pieces.read_model(sentence_pieces.default_model_file())
    encoded = sentence_pieces.encode(_documents(spark, data_dir).select("doc_id", "text"), "text", model)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return sentence_pieces.decode(encoded, "ids", model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
