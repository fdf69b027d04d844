"""Language identification with a string kernel.

Two texts are alike when they hold the same character n-grams: the blended
spectrum kernel counts the n-grams (2 to 4 bytes of lower-cased UTF-8) present in
both, divided by the root of the product of how many each holds. It is
evaluated only against a few landmark texts (the Nyström method), which turns
every text into a short vector; kernel ridge regression on these vectors, one
language against the rest, gives the scores.

The classifier is fitted on a bounded sample of labelled rows
(``sample_rows``, ``landmarks``). Every text is then scored whole: a batch of
texts becomes a matrix of n-gram presence, and two matrix products give all
scores. N-grams share ``2**14`` hashed columns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelftrack.llm.arrays import TextSlice, sliced, text_slices, unused_names

COLUMNS = 1 << 14
ORDERS = (2, 3, 4)
UNKNOWN = "und"


def presence(part: TextSlice) -> np.ndarray:
    """Which hashed n-grams each text of a slice holds, as a matrix of zeros and ones (float32)."""
    out = np.zeros((len(part), COLUMNS), np.float32)
    flat = out.ravel()
    data = part.data.astype(np.uint32)
    data += 32 * ((data >= 65) & (data <= 90)).astype(np.uint32)
    row = np.repeat(np.arange(len(part), dtype=np.int64) * COLUMNS, np.diff(part.offsets))
    code = data
    for order in range(2, max(ORDERS) + 1):
        if len(data) < order:
            break
        code = code[:-1] * np.uint32(0x01000193) + data[order - 1:]
        if order in ORDERS:
            column = ((code ^ np.uint32(order)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)
            # N-grams that would run into the next text are left out.
            inside = row[: len(column)] == row[order - 1:]
            flat[(row[: len(column)] + column)[inside]] = 1
    return out


@dataclass
class LanguageModel:
    """Fitted classifier: landmark presence vectors and, per language, weights on the kernel values."""

    languages: list[str]
    landmarks: np.ndarray  # columns x landmarks, each scaled to length 1
    weights: np.ndarray  # landmarks x languages

    def scores(self, held: np.ndarray) -> np.ndarray:
        """One row per text: a value per language, about 1 for its own and 0 for others."""
        size = np.sqrt(held.sum(axis=1, keepdims=True))
        return (held @ self.landmarks) / np.maximum(size, 1) @ self.weights


def fit(texts: list[str], languages: list[str], landmarks: int = 96, ridge: float = 1e-3, seed: int = 0) -> LanguageModel:
    """Kernel ridge regression, one against the rest, on Nyström features of ``texts``."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((COLUMNS, 0), np.float32), np.zeros((0, 0), np.float32))
    held = np.concatenate([presence(part) for part in text_slices(pa.array(texts, pa.string()), 200_000)])
    held /= np.maximum(np.sqrt(held.sum(axis=1, keepdims=True)), 1)
    labels = np.array([names.index(x) for x in languages])
    order = np.random.default_rng(seed).permutation(len(texts))
    chosen = np.concatenate([order[labels[order] == k][: -(-landmarks // len(names))] for k in range(len(names))])
    base = held[chosen]
    values, vectors = np.linalg.eigh((base @ base.T).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = held @ base.T @ root
    target = np.eye(len(names))[labels]
    balance = 1 / np.bincount(labels)[labels]  # every language weighs the same
    gram = features.T @ (features * balance[:, None])
    solved = np.linalg.solve(gram + ridge * np.eye(gram.shape[0]), features.T @ (target * balance[:, None]))
    return LanguageModel(names, np.ascontiguousarray(base.T), (root @ solved).astype(np.float32))


def fit_on_sample(labelled: DataFrame, text: str, language: str, order: list[str],
                  sample_rows: int = 2000, max_chars: int = 20_000, **options) -> LanguageModel:
    """Fit on about ``sample_rows`` labelled rows, picked by a hash of the columns ``order`` and the text.

    Rows with a text over ``max_chars`` characters are not used for fitting, to bound the sample's size.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull() & (F.length(text) <= max_chars)
                            & F.col(text).rlike(r"\p{L}"))
    total = usable.count()
    draw = F.pmod(F.xxhash64(*order, text), F.lit(1 << 40))
    picked = (usable.where(draw < int((1 << 40) * min(1.0, sample_rows / max(total, 1))))
              .select(F.col(text).alias("text"), F.col(language).alias("language")).collect())
    picked = sorted((r.text, r.language) for r in picked)
    return fit([t for t, _ in picked], [x for _, x in picked], **options)


def identify(texts: DataFrame, text: str, model: LanguageModel,
             predicted: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language and its score (0 to 1) to every row; existing columns of these names are replaced.

    ``und`` with score 0 is given to texts that are NULL or have no letter, and to all when the model knows no language.
    The score is the language's share of all positive scores, so equal evidence for two languages gives 0.5.
    """
    rows = texts.drop(predicted, score)
    rows = rows.withColumn(*unused_names(rows.columns, "letters"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    names = rows.columns[:-1]
    shared = texts.sparkSession.sparkContext.broadcast(model)  # its size depends on the landmarks only

    def run(batches):
        known = shared.value
        for some, part in sliced(batches, names.index(text)):
            letters = some.column(len(names)).to_numpy(zero_copy_only=False)
            best, share = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
            if known.languages:
                values = np.maximum(known.scores(presence(part)), 1e-9).astype(np.float64)
                best[letters] = np.array(known.languages, object)[values.argmax(axis=1)][letters]
                share[letters] = (values.max(axis=1) / values.sum(axis=1))[letters]
            yield pa.RecordBatch.from_arrays([*some.columns[:-1], pa.array(best, pa.string()), pa.array(share, pa.float64())],
                                             [*names, predicted, score])

    schema = T.StructType([*rows.schema.fields[:-1], T.StructField(predicted, T.StringType()), T.StructField(score, T.DoubleType())])
    return rows.mapInArrow(run, schema)
