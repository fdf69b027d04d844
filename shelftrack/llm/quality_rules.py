"""Quality rules for documents, written with Spark expressions only.

Fixed rules reject documents with fewer than 50 words or with more than half of their
words inside repeated three-word windows. What passes is compared with its
language: the document's distribution of character classes and of common words
is held against that of all documents in the language, by Jensen-Shannon
distance (0 for equal, 1 for disjoint distributions). Short documents have
unreliable distributions and are not judged this way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.sources.storage import new_work_dir

GAP = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MIN_WORDS_COMPARED = 100
MAX_CHARACTER_DISTANCE = 0.27
MAX_WORD_DISTANCE = 0.4

#: Frequent function words of English, French, German and Spanish.
COMMON_WORDS = ["the", "of", "and", "to", "that", "is", "le", "la", "et", "les", "des", "en",
                "der", "die", "und", "von", "zu", "das", "el", "los", "que", "y", "del", "una"]
#: Digits, capitals, punctuation and everything beyond ASCII; white space and the rest are counted besides.
CHARACTER_CLASSES = [r"[0-9]+", r"[A-Z]+", r"[!-/:-@\[-`{-~]+", r"[^\x00-\x7F]+"]


def measure(documents: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with the counts that the rules need and both histograms."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = documents.select(*keep, whole.alias("_text"), F.length(whole).alias("_size"), F.array_remove(F.split(whole, GAP), "").alias("_words"))
    windows = F.when(F.size("_words") > 2, F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.struct(F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("code"), i.alias("at"))))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    common = F.filter("_words", lambda w: F.lower(w).isin(COMMON_WORDS))
    counted = words.select(
        *keep, "_text", "_size", F.size("_words").cast("long").alias("n_words"), F.sort_array(windows).alias("_windows"),
        lines.alias("_lines"), F.transform(common, F.lower).alias("_common"),
        F.length(F.regexp_replace("_text", GAP, "")).cast("long").alias("word_chars"),
        (F.col("_size") - F.length(F.regexp_replace("_text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"))
    again = F.filter("_windows", lambda w, i: F.when(i > 0, w["code"] == F.get("_windows", i - 1)["code"]).otherwise(False)
                     | F.coalesce(w["code"] == F.get("_windows", i + 1)["code"], F.lit(False)))
    places = counted.select(
        *keep, "n_words", "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.array(*(F.col("_size") - F.length(F.regexp_replace("_text", c, "")) for c in CHARACTER_CLASSES),
                F.col("_size") - F.col("word_chars").cast("int")).alias("_classes"), "_size",
        F.concat(F.transform(F.array(*map(F.lit, COMMON_WORDS)), lambda w: F.size(F.filter("_common", lambda x: x == w))),
                 F.array(F.col("n_words").cast("int") - F.size("_common"))).alias("common"),
        F.sort_array(F.transform(again, lambda w: w["at"])).alias("_again"))
    covered = F.transform("_again", lambda at, i: F.coalesce(F.least(F.lit(3), F.get("_again", i + 1) - at), F.lit(3)))
    repeated = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")
    return places.select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"),
                         F.concat("_classes", F.array(F.col("_size") - F.aggregate("_classes", F.lit(0), lambda a, b: a + b))).alias("characters"), "common")


def _distance(one: str, other: str) -> Column:
    """Jensen-Shannon distance of two arrays of counts, to base 2."""
    total = [F.aggregate(c, F.lit(0.0), lambda a, b: a + b) for c in (one, other)]

    def term(a, b):
        p, q = (F.coalesce(F.try_divide(x, t), F.lit(0.0)) for x, t in zip((a, b), total))
        middle = (p + q) / 2
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)

    parts = F.zip_with(one, other, term)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def judge(documents: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id") -> DataFrame:
    """One row per document: key, counts, ``base_failed``, both distances and ``kept``.

    NULL and empty texts have no words and fail. A document without a language is compared with all documents.
    """
    path = new_work_dir(documents.sparkSession, "quality_rules")
    source = documents.select(F.col(key).alias("_key"), F.coalesce(F.col(language), F.lit("")).alias("_language"), F.col(text).alias("_body"))
    measure(source, "_body", ["_key", "_language"]).write.parquet(path)
    measured = documents.sparkSession.read.parquet(path)

    def total(column: str, size: int) -> Column:
        return F.array(*(F.sum(F.get(column, F.lit(k))).cast("double") for k in range(size))).alias(f"all_{column}")

    totals = [total("characters", len(CHARACTER_CLASSES) + 2), total("common", len(COMMON_WORDS) + 1)]
    references = (measured.where("_language != ''").groupBy("_language").agg(*totals)
                  .unionByName(measured.agg(*totals).select(F.lit("").alias("_language"), "all_characters", "all_common")))
    short = F.col("n_words") < MIN_WORDS
    failed = short | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    compared = measured.join(references, "_language", "left").withColumns({
        "base_failed": failed, "character_distance": _distance("characters", "all_characters"), "word_distance": _distance("common", "all_common")})
    close = (F.col("character_distance") <= MAX_CHARACTER_DISTANCE) & (F.col("word_distance") <= MAX_WORD_DISTANCE)
    return compared.select(
        F.col("_key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ((F.col("n_words") < MIN_WORDS_COMPARED) | F.coalesce(close, F.lit(True)))).alias("kept"),
        "character_distance", "word_distance")
