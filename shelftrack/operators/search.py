"""A word index over catalog titles, and searches in it.

Weights are BM25: rare words weigh more, repeated words a little more, and words of long titles less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.operators.catalog import newest_catalog_rows
from shelftrack.sources.storage import stored

SATURATION = 1.2  # how soon repetitions of a word stop counting
LENGTH_SHARE = 0.75  # how much of the weight depends on the title's length


def words(text):
    """Lower-cased runs of letters, combining marks and numbers, in order and with repetitions."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1)), F.lower)


def search_index(catalog: DataFrame) -> DataFrame:
    """``word, item_id, n_times, weight`` for every distinct word of each item's newest title.

    Items without words give no row but count in the number of items and in their mean length.
    """
    titles = stored(newest_catalog_rows(catalog).select("item_id", F.coalesce(words("title"), F.array()).alias("words")), "search_titles")
    n_items, mean_length = titles.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    found = (titles.select("item_id", F.size("words").alias("length"), F.explode("words").alias("word"))
             .groupBy("word", "item_id", "length").agg(F.count(F.lit(1)).alias("n_times")))
    # Counted from the titles, not from the rows above: counts are merged before the shuffle, so a word of most titles is no burden.
    frequency = titles.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (n_items - F.col("n") + 0.5) / (F.col("n") + 0.5))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / (mean_length or 1.0))
    weight = rarity * F.col("n_times") * (SATURATION + 1) / (F.col("n_times") + damping)
    return found.join(frequency, "word").select("word", "item_id", "n_times", weight.alias("weight"))


def write_index(index: DataFrame, path: str) -> None:
    """Write the index sorted by word over all files.

    A lookup then opens only the files and row groups whose range of words holds the word. A word of very many items
    spans several files.
    """
    index.repartitionByRange("word", "item_id").sortWithinPartitions("word", "item_id").write.parquet(path)


def search(index: DataFrame, text: str, k: int = 20) -> DataFrame:
    """The ``k`` items whose titles fit the searched text best, with their ``score``; equal scores by item id."""
    searched = [w for (w,) in index.sparkSession.range(1).select(F.explode(F.array_distinct(words(F.lit(text))))).collect()]
    return (index.where(F.col("word").isin(searched)).groupBy("item_id").agg(F.sum("weight").alias("score"))
            .orderBy(F.desc("score"), "item_id").limit(k))
