"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` with the columns of the documents
table and returns them again; the last returns the packed pieces with their
token ids. Between stages the documents are written as Parquet and read again.

Packed pieces name their document by its id, so each document should have one of its own; documents that share an
id are still told apart when near copies go. Columns beyond those of the documents table are carried along up to the
last stage, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.llm import byte_bpe, language_id, near_documents, packing, personal_data, repeated_passages
from shelftrack.sources.storage import new_work_dir
from shelftrack.sources.tables import table_path


def recognise_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, NULL texts included; fill in missing language labels.

    Where no document has a label, no language can be told from another: all texts with letters stay, unlabelled.
    """
    model = language_id.fit_on_sample(docs, "text", "lang", ["doc_id"])
    predicted, score = _unused(docs, "predicted"), _unused(docs, "score")
    found = language_id.identify(docs, "text", model, predicted=predicted, score=score)
    known = F.when(F.col(predicted) != language_id.UNKNOWN, F.col(predicted))
    return found.where(known.isNotNull() | F.col("text").rlike(r"\p{L}")).withColumn("lang", F.coalesce("lang", known)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id (NULL counts as the largest).

    Rows are told apart by a number of their own, so a clean text never goes because it shares its id with a copy.
    """
    root = new_work_dir(spark, "near_copies")
    row = _unused(docs, "row")
    # Stored, so that every later read sees the same numbers.
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    near_documents.near_document_groups(rows, key=row).join(rows.select(row, "doc_id"), row).write.parquet(f"{root}/groups")
    groups = spark.read.parquet(f"{root}/groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = groups.groupBy("component_id").agg(F.min_by(row, order).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    others = groups.join(kept, "component_id").where(F.col(row) != F.col("kept")).select(row)
    return rows.join(others, row, "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that occur elsewhere, and what is left of a character that a cut went through."""
    kept = _unused(docs, "kept")
    text = F.replace(F.make_valid_utf8(F.col(kept).cast("string")), F.lit("�"), F.lit(""))
    return _with_text(repeated_passages.remove_repeated_passages(docs, output=kept).withColumn("text", text), docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    model = personal_data.train_on_sample(docs, "text")
    return _with_text(personal_data.find_personal_data(docs, "text", model, spans=_unused(docs, "spans"), redact=True), docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return packing.pack_documents(docs, byte_bpe.read_ranks(byte_bpe.default_rank_file()))


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have yet."""
    while name in docs.columns:
        name += "_"
    return name


def _with_text(changed: DataFrame, docs: DataFrame) -> DataFrame:
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


STAGES = [
    ("language ID", recognise_language),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("personal data", redact_personal_data),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    root = new_work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/stage={number}")
        docs = spark.read.parquet(f"{root}/stage={number}")
    return docs
