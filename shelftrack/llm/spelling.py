"""Group spelling variants: rare words one letter away from a much more frequent one.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Comparing all words with each other is out of the question, and so is a join
on all their possible edits: a word of eight letters has about 500. So the
vocabulary is first put into a Bloom filter, which every task gets, and each word's
edits are looked up there. Only edits that may be words are joined with
the vocabulary itself, which sorts out the filter's false positives.

The filter is sharded by word length, so an edit is looked up only among words as
long as itself, and blocked: all bits of a word lie in one 64-bit block. It has at most
``MOST_BLOCKS`` blocks, whatever the vocabulary; a fuller filter lets more edits
through to the join and loses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.llm.arrays import BASE, mix, ragged
from shelftrack.sources.storage import new_work_dir

# Words are runs of these letters; only A-Z are lower-cased.
WORD = "[A-Za-zÀ-ÿ]+"
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
LONGEST_SHARD = 40  # longer words share a shard
WORDS_PER_BLOCK = 4
MOST_BLOCKS = 2**21
EDITS_AT_ONCE = 500_000
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def count_words(texts: DataFrame, text: str, min_length: int = 6) -> DataFrame:
    """``word, n``: how often each word of ``min_length`` letters or more occurs in all texts."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = F.regexp_extract_all(F.translate(F.col(text), upper, upper.lower()), F.lit(f"({WORD})"), F.lit(1))
    return (texts.select(F.explode(found).alias("word")).where(F.length("word") >= min_length)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


class Letters:
    """Many words as one array of letters, with the hash of every word and of all words one edit away."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        self.place = np.arange(len(self.codes)) - self.starts[self.word]
        powers = np.full(int(self.lengths.max(initial=0)) + 1, BASE, np.uint64)
        powers[0] = 1
        self.power = np.cumprod(powers, dtype=np.uint64)[self.place]
        own = _CODES[self.codes] * self.power
        self._sums = np.append(np.uint64(0), np.cumsum(own, dtype=np.uint64))
        # The same letters, each moved one place to the front.
        moved = own * np.uint64(pow(BASE, -1, 2**64))
        self._moved = np.append(np.uint64(0), np.cumsum(moved, dtype=np.uint64))
        self.hashes = self._sums[self.starts + self.lengths] - self._sums[self.starts]

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions whose letter may be left out, and the hash of what is left; each result comes once."""
        at = np.flatnonzero((self.place == 0) | (self.codes != np.roll(self.codes, 1)))
        word = self.word[at]
        start, end = self.starts[word], self.starts[word] + self.lengths[word]
        return at, self._sums[at] - self._sums[start] + self._moved[end] - self._moved[at + 1]

    def replacements(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Positions, the letter to put there, and the hash of the result.

        Only later letters of the alphabet are put in: the other word of such a pair finds the rest.
        """
        later = np.searchsorted(LETTERS, self.codes, side="right")
        counts = len(LETTERS) - later
        step = EDITS_AT_ONCE // len(LETTERS)
        for first in range(0, len(self.codes), step):
            part = slice(first, first + step)
            at = np.repeat(np.arange(first, first + len(counts[part])), counts[part])
            letter = LETTERS[ragged(later[part], counts[part])]
            yield at, letter, self.hashes[self.word[at]] + (_CODES[letter] - _CODES[self.codes[at]]) * self.power[at]


class WordFilter:
    """Blocked Bloom filters, one per word length, in one array."""

    def __init__(self, words_by_length: dict[int, int]):
        counts = np.zeros(LONGEST_SHARD + 1, np.int64)
        for length, n in words_by_length.items():
            counts[min(length, LONGEST_SHARD)] += n
        share = min(1.0, MOST_BLOCKS * WORDS_PER_BLOCK / max(1, counts.sum()))
        self.blocks = (counts * share / WORDS_PER_BLOCK).astype(np.int64) + (counts > 0)
        self.first = np.cumsum(self.blocks) - self.blocks
        self.bits = np.zeros(int(self.blocks.sum()) + 1, np.uint64)

    def places(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of each word; lengths without words have block -1."""
        mixed = mix(hashes)
        shard = np.minimum(lengths, LONGEST_SHARD)
        block = self.first[shard] + ((mixed >> np.uint64(32)) * self.blocks[shard].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        bits = np.zeros(len(mixed), np.uint64)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
        return np.where(self.blocks[shard] > 0, block, -1), bits

    def may_hold(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        block, bits = self.places(hashes, lengths)  # block -1 is the last, which stays empty
        return self.bits[block] & bits == bits


def build_filter(words: DataFrame) -> WordFilter:
    """The filter of all words; tasks find each word's bits, and Spark joins the bits of a block."""
    sizes = words.groupBy(F.least(F.length("word"), F.lit(LONGEST_SHARD)).alias("length")).count().collect()
    found = WordFilter({r["length"]: r["count"] for r in sizes})

    def run(batches):
        for batch in batches:
            letters = Letters(batch.column(0).to_pylist())
            block, bits = found.places(letters.hashes, letters.lengths)
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    blocks = words.select("word").mapInArrow(run, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    table = blocks.toPandas()  # MOST_BLOCKS rows at most
    found.bits[table["block"].to_numpy(np.int64)] = table["bits"].to_numpy(np.int64).view(np.uint64)
    return found


def likely_edits(words: DataFrame, word_filter: WordFilter) -> DataFrame:
    """``word, n, edit``: each word with its edits that the filter lets through."""
    shared = words.sparkSession.sparkContext.broadcast(word_filter)

    def edits(words: list[str], letters: Letters) -> Iterator[tuple[int, str]]:
        known = shared.value
        at, hashes = letters.deletions()
        hit = at[known.may_hold(hashes, letters.lengths[letters.word[at]] - 1)]
        for i, p in zip(letters.word[hit].tolist(), letters.place[hit].tolist()):
            yield i, words[i][:p] + words[i][p + 1:]
        for at, letter, hashes in letters.replacements():
            hit = np.flatnonzero(known.may_hold(hashes, letters.lengths[letters.word[at]]))
            where = at[hit]
            for i, p, code in zip(letters.word[where].tolist(), letters.place[where].tolist(), letter[hit].tolist()):
                yield i, words[i][:p] + chr(code) + words[i][p + 1:]

    def run(batches):
        for batch in batches:
            for first in range(0, len(batch), 2_000):
                part = batch.slice(first, 2_000)
                texts = part.column(0).to_pylist()
                found = list(edits(texts, Letters(texts)))
                of = pa.array([i for i, _ in found], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0).take(of), part.column(1).take(of), pa.array([e for _, e in found], pa.string())],
                                                 ["word", "n", "edit"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, edit string")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: every ordered pair of near words."""
    known = words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n"))
    pairs = likely_edits(words, build_filter(words)).join(known, "edit")

    def pair(*columns: str):
        return F.struct(*[F.col(c).alias(name) for c, name in zip(columns, ("word", "n", "other", "other_n"))])

    return pairs.select(F.inline(F.array(pair("word", "n", "edit", "edit_n"), pair("edit", "edit_n", "word", "n"))))


def last_forms(forms: DataFrame, path: str) -> DataFrame:
    """``word, root`` for a table ``word, form``: where following the forms ends.

    Each round doubles how far every word has got. Every form is more frequent than its word, so chains are
    short and have no rings.
    """
    spark = forms.sparkSession
    reached = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    for number in range(64):
        reached.write.parquet(f"{path}/round={number}")
        reached = spark.read.parquet(f"{path}/round={number}")
        if reached.where("moved").isEmpty():
            break
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
    return reached.select("word", "root")


def spelling_variants(texts: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    Words have ``min_length`` letters and ``min_count`` occurrences at least. ``n_near`` counts a word's near words. The most
    frequent of them (the smallest, if several are) is its ``form``, the spelling it is a variant of, if it occurs ``times`` as often as
    the word; otherwise ``form`` is NULL. ``root`` is the last form reached from the word, or the word itself. NULL and
    empty texts have no words; other columns are not read.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants: times must be 2 or more")
    spark = texts.sparkSession
    path = new_work_dir(spark, "spelling")
    count_words(texts, text, min_length).where(F.col("n") >= min_count).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "word")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= times * F.col("n")
    (words.join(near, "word", "left")
     .select("word", F.when(frequent, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
             F.when(frequent, -F.col("best.rank")).alias("form_n"))
     .write.parquet(f"{path}/forms"))
    formed = spark.read.parquet(f"{path}/forms")
    roots = last_forms(formed.where(F.col("form").isNotNull()), f"{path}/roots")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
