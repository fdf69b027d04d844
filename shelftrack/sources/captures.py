"""Read captured listing pages from Parquet, JSON lines or saved HTML files.

Every format is read with the declared capture schema; no type is inferred.
Rows whose key fields (run, category, page, attempt) do not parse are set
aside with a reason instead of failing the job.

Saved HTML files live under key-named folders::

    {root}/run_id=1041/category_idx=7/page=2/attempt=1/<any name>.html

Their key comes from the folder names; ``html`` is the file decoded as UTF-8
(invalid bytes become replacement characters) and the other fields are NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelftrack.schemas import CAPTURE_KEY, PAGE_CAPTURES

CORRUPT = "_corrupt_record"


@dataclass
class CaptureScan:
    captures: DataFrame  # rows with parsable keys, in the declared schema
    rejected: DataFrame  # source, reason


def _split_keys(df: DataFrame, source: F.Column) -> CaptureScan:
    bad_key = F.lit(False)
    for k in CAPTURE_KEY:
        bad_key = bad_key | F.col(k).isNull()
    corrupt = F.col(CORRUPT).isNotNull() if CORRUPT in df.columns else F.lit(False)
    reason = F.when(bad_key, F.when(corrupt, F.lit("unparsable_row")).otherwise(F.lit("bad_key")))
    tagged = df.withColumn("_reason", reason)
    good = tagged.where(F.col("_reason").isNull()).select(*PAGE_CAPTURES.fieldNames())
    bad = tagged.where(F.col("_reason").isNotNull()).select(source.alias("source"), F.col("_reason").alias("reason"))
    return CaptureScan(good, bad)


def scan_parquet(spark: SparkSession, path: str) -> CaptureScan:
    df = spark.read.schema(PAGE_CAPTURES).parquet(path)
    return _split_keys(df, F.to_json(F.struct(*CAPTURE_KEY)))


def scan_json_lines(spark: SparkSession, path: str) -> CaptureScan:
    """JSON lines with the capture fields; a value that does not fit its type becomes NULL, a line without a usable key is set aside."""
    schema = T.StructType(PAGE_CAPTURES.fields + [T.StructField(CORRUPT, T.StringType())])
    df = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .json(path)
    )
    return _split_keys(df, F.coalesce(F.col(CORRUPT), F.to_json(F.struct(*CAPTURE_KEY))))


_KEY_PATTERN = {k: rf"/{k}=([^/]*)/" for k in CAPTURE_KEY}


def scan_html_files(spark: SparkSession, root: str, glob: str | None = None) -> CaptureScan:
    """Saved page bodies under key-named folders (see module docs).

    ``glob`` restricts the file names read (for example ``*.html``); hidden
    files and Spark's own markers are always skipped.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root)
    cols = []
    for f in PAGE_CAPTURES.fields:
        if f.name in _KEY_PATTERN:
            raw = F.regexp_extract(F.col("path"), _KEY_PATTERN[f.name], 1)
            cols.append(F.when(raw != "", raw).try_cast(f.dataType).alias(f.name))
        elif f.name == "html":
            cols.append(F.col("content").cast("string").alias("html"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    df = files.select(*cols, F.col("path").alias("_path"))
    return _split_keys(df, F.col("_path"))


def scan_page_captures(spark: SparkSession, path: str, fmt: str = "parquet") -> CaptureScan:
    """Read captures in ``fmt`` (``parquet``, ``json`` or ``html``) into the typed capture table."""
    readers = {"parquet": scan_parquet, "json": scan_json_lines, "html": scan_html_files}
    if fmt not in readers:
        raise ValueError(f"unknown capture format {fmt!r}")
    return readers[fmt](spark, path)
