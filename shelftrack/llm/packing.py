"""Best-fit packing of tokenised documents into sequences of fixed length.

Only a document longer than a sequence is cut: its first piece takes the odd
length, all others are full. How many pieces there are of each length (at most
``capacity`` numbers) decides the packing. Starting from the longest piece,
the gap it leaves is looked up among the sums of one, two and three available
lengths; a combination that fills it exactly is used as often as its lengths
last. Only where no exact complement exists does the longest piece that fits
go in, and the rest of the gap is treated the same way.

The resulting patterns say which numbered piece of a length goes where. Pieces
are numbered per length within many hash buckets, so a length that a large
part of all documents share is numbered by many tasks.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrack.llm.byte_bpe import encode
from shelftrack.sources.storage import new_work_dir


def _exact_fill(gap: int, left: np.ndarray) -> tuple[int, ...]:
    """One, two or three available lengths that sum to ``gap`` (the longest first), or nothing."""
    if left[gap]:
        return (gap,)
    have = left > 0
    two = have[1:gap] & have[gap - 1:0:-1]
    if gap % 2 == 0 and left[gap // 2] < 2:
        two[gap // 2 - 1] = False
    if two.any():
        a = int(np.flatnonzero(two)[-1]) + 1
        return (a, gap - a)
    for a in np.flatnonzero(have[:gap - 1])[::-1].tolist():
        second = np.arange(min(a, gap - a - 1), (gap - a - 1) // 2, -1)
        for b in second[have[second] & have[gap - a - second]].tolist():
            if all(left[part] >= n for part, n in Counter((a, b, gap - a - b)).items()):
                return a, b, gap - a - b
    return ()


def plan_patterns(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """``(times, lengths)`` patterns that use every piece once; the lengths of each sum to ``capacity`` at most."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    patterns = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            parts = [longest]
            left[longest] -= 1  # what the pattern under construction uses is not available to itself
            gap = capacity - longest
            while gap:
                more = _exact_fill(gap, left)
                if not more:
                    fitting = np.flatnonzero(left[:gap + 1])
                    if not len(fitting):
                        break
                    more = (int(fitting[-1]),)
                for part in more:
                    left[part] -= 1
                    gap -= part
                parts += more
            used = Counter(parts)
            for part, n in used.items():
                left[part] += n
            times = int(min(left[part] // n for part, n in used.items()))
            for part, n in used.items():
                left[part] -= n * times
            patterns.append((times, tuple(parts)))
    return patterns


def _slots(patterns: list[tuple[int, tuple[int, ...]]]) -> pd.DataFrame:
    """Where pieces number ``first`` and up of each length go: one row per place of a pattern."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for times, parts in patterns:
        offset = 0
        for part in parts:
            rows.append((part, used[part], sequence, offset))
            used[part] += times
            offset += part
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


END_OF_TEXT = "<|endoftext|>"


def encode_with_marks(documents: DataFrame, key: str, text: str, ranks: dict[bytes, int], mark: str, mark_id: int) -> DataFrame:
    """``key, ids``: as :func:`encode`, but the string ``mark`` in a text is the one token ``mark_id``.

    What stands between marks is encoded as a text of its own.
    """
    marked = F.coalesce(F.contains(text, F.lit(mark)), F.lit(False))
    parts = (documents.where(marked).withColumn("row", F.monotonically_increasing_id())
             .select("row", F.col(key).alias("key"), F.posexplode(F.split(text, re.escape(mark), -1)).alias("place", "text"))
             .select(F.struct("row", "key", "place").alias("part"), "text"))
    found = encode(parts, "part", "text", ranks).groupBy("part.row", "part.key").agg(
        F.array_sort(F.collect_list(F.struct("part.place", "ids"))).alias("parts"))
    between = F.lit(mark_id.to_bytes(4, "little"))
    ids = F.aggregate("parts", F.lit(b""), lambda done, p: F.concat(done, F.when(p["place"] > 0, between).otherwise(F.lit(b"")), p["ids"]))
    return encode(documents.where(~marked), key, text, ranks).unionByName(found.select(F.col("key").alias(key), ids.alias("ids")))


def cut_pieces(encoded: DataFrame, key: str, capacity: int, end_id: int) -> DataFrame:
    """``key, piece, start, length, ids`` of every document, its ids followed by ``end_id``."""
    ids = F.concat("ids", F.lit(end_id.to_bytes(4, "little")))
    total = (F.octet_length("ids") / 4 + 1).cast("long")
    pieces = F.ceil(total / capacity).cast("int")
    first = total - (pieces - 1) * capacity
    start = F.when(F.col("piece") == 0, F.lit(0).cast("long")).otherwise(F.col("first") + (F.col("piece") - 1) * capacity)
    length = F.when(F.col("piece") == 0, F.col("first")).otherwise(F.lit(capacity).cast("long"))
    return (encoded.select(key, ids.alias("ids"), first.alias("first"), F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"))
            .select(key, "piece", start.alias("start"), length.alias("length"),
                    F.substring("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids")))


def place_pieces(pieces: DataFrame, order: list[str], capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` between 1 and ``capacity``.

    ``order`` names columns that tell pieces apart; rows equal in all of them may trade places.
    ``pieces`` is read several times and should be a stored table.
    """
    spark = pieces.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = pieces.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = spread.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(plan_patterns(counts, capacity))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")
    numbered = (spread.withColumn("number", F.row_number().over(Window.partitionBy("length", "bucket").orderBy(*order)) - 1)
                .join(sizes.select("length", "bucket", before.alias("before")), ["length", "bucket"])
                .withColumn("number", F.col("before") + F.col("number")))
    rank = slots["length"].to_numpy(np.int64) << 48 | slots["first"].to_numpy(np.int64)
    table = spark.sparkContext.broadcast(  # some rows per length, whatever the number of pieces
        (rank, slots["first"].to_numpy(), slots["sequence"].to_numpy(), slots["offset"].to_numpy()))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        ranks, first, sequence, offset = table.value
        at = np.searchsorted(ranks, length.to_numpy(np.int64) << 48 | number.to_numpy(np.int64), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + number.to_numpy() - first[at], "offset": offset[at]})

    return (numbered.withColumn("place", place("length", "number"))
            .select(*pieces.columns, "place.sequence_id", "place.offset"))


def pack_documents(documents: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text",
                   capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece: key, ``piece``, ``start``, ``length``, ``ids`` (4 bytes each), ``sequence_id``, ``offset``.

    The ids of a sequence are those of its pieces in the order of ``offset``. A NULL or empty text is a piece of one id. An empty
    table gives an empty result. ``END_OF_TEXT`` in a text is one token, with the first id that ``ranks`` leave free.
    """
    pieces = cut_pieces(encode_with_marks(documents, key, text, ranks, END_OF_TEXT, max(ranks.values()) + 1), key, capacity, end_id)
    path = new_work_dir(documents.sparkSession, "packing")
    pieces.write.parquet(path, compression="zstd")
    return place_pieces(documents.sparkSession.read.parquet(path), [key, "piece", "start"], capacity)
