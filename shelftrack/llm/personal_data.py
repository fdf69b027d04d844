"""Find personal data in texts: fixed rules, and a model for what the rules miss.

The rules find e-mail and IP addresses, payment card and phone numbers that have
a strict written form. A semi-Markov conditional random field then looks at the
surroundings of every digit and ``@``: it scores whole candidate spans of up to
``LONGEST`` tokens (how many digits, which separators, checksum, quotes, the word
before) and picks boundaries and kinds together by dynamic programming over all
ways to cut the surroundings into spans. Its spans are added where no rule's
span lies, among them secrets such as access tokens.

The model is trained here on generated entities set between words of sampled
texts; nothing needs labelled data.
"""

from __future__ import annotations

import random
import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelftrack.llm.arrays import sliced

KINDS = ["email", "ip", "card", "phone", "secret"]
LONGEST = 14
AROUND = 8

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
_SITE = re.compile(r"[0-9@]")
_KEYWORD = re.compile(r"(?i)(?:token|key|secret|password|passwd|pwd|auth|bearer)\W{0,4}$")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Grown from each ``@``, so that long runs of letters are not searched again and again."""
    found, floor, at = [], 0, text.find("@")
    while at >= 0:
        start = floor + len(text[floor:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        floor = domain.end() if domain else at + 1
        if domain:
            found.append(("email", start, floor))
        at = text.find("@", floor)
    return found


def rule_spans(text: str) -> list[Span]:
    """Spans of the fixed rules, leftmost and not overlapping within a kind, ordered by kind and start.

    A written form that fails its check (address parts over 255, wrong number of digits, wrong checksum) is dropped.
    """
    spans = _emails(text)
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m.group()) <= 15:
                spans.append(("phone", *m.span()))
    return spans


FEATURES = ["always", "plus first", "brackets", "separators only between digits", "open left", "open right", "quoted",
            "keyword before", "one @ with a dotted name after it", "some @", "three dots between numbers up to 255",
            "checksum", "letters", "letters and digits mixed", "hex only", "space inside", "starts or ends with punctuation",
            *(f"{n} digits or more" for n in (1, 4, 8, 10, 12, 16, 20)), *(f"{n} characters or more" for n in (6, 16, 24, 32))]


def _features(text: str, start: int, end: int) -> list[float]:
    """Properties of the whole span, in the order of ``FEATURES``."""
    s = text[start:end]
    digits = "".join(filter(str.isdecimal, s)) if s.isascii() else ""
    letters = any(map(str.isalpha, s))
    name, _, host = s.partition("@")
    parts = s.split(".")
    before, after = text[start - 1: start], text[end: end + 1]
    size = len(s)
    return [
        1, s[0] == "+", "(" in s and ")" in s, not letters and not set(s) - set(" -.()+0123456789"),
        before.isalnum(), after.isalnum(), before != "" and before in "\"'`" and before == after,
        bool(_KEYWORD.search(text, max(0, start - 14), start)), bool(name) and host.count(".") > 0 and "@" not in host,
        "@" in s, len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts),
        len(digits) > 11 and passes_luhn(digits), letters, letters and bool(digits) and s.isalnum(),
        s.isalnum() and not set(s.lower()) - set("0123456789abcdef"), " " in s, not (s[0].isalnum() or s[0] in "+(") or not s[-1].isalnum(),
        *(len(digits) >= n for n in (1, 4, 8, 10, 12, 16, 20)), *(size >= n for n in (6, 16, 24, 32)),
    ]


@dataclass
class SpanModel:
    """Weights of the span features, one column per kind. A token outside all spans scores 0."""

    weights: np.ndarray

    def find(self, text: str) -> list[Span]:
        """The best-scoring cut of the surroundings of each digit or ``@`` into spans."""
        tokens = [m.span() for m in _TOKEN.finditer(text)] if _SITE.search(text) else []
        found, first, last = [], None, -1
        for i, (a, b) in enumerate([*tokens, (0, 0)]):
            site = i < len(tokens) and _SITE.search(text, a, b)
            if first is not None and (i == len(tokens) or site and i - last > 2 * AROUND):
                found += self._best_cut(text, tokens[max(0, first - AROUND): last + AROUND + 1])
                first = None
            if site:
                first, last = i if first is None else first, i
        return found

    def _best_cut(self, text: str, tokens: list[tuple[int, int]]) -> list[Span]:
        spans, ends = candidates(text, tokens)
        scores = np.array([_features(text, tokens[i][0], tokens[j - 1][1]) for i, j in spans], float) @ self.weights
        kinds, values = scores.argmax(axis=1), scores.max(axis=1)
        best, choice = [0.0], [None]
        for j in range(1, len(tokens) + 1):
            value, pick = best[j - 1], None
            for k in ends[j]:
                if best[spans[k][0]] + values[k] > value:
                    value, pick = best[spans[k][0]] + values[k], k
            best.append(value)
            choice.append(pick)
        found, j = [], len(tokens)
        while j:
            k = choice[j]
            if k is not None:
                found.append((KINDS[kinds[k]], tokens[spans[k][0]][0], tokens[j - 1][1]))
            j = j - 1 if k is None else spans[k][0]
        return found[::-1]


def candidates(text: str, tokens: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Spans of up to ``LONGEST`` tokens that hold a digit or ``@`` and no wide gap, and which of them end where."""
    spans, ends = [], [[] for _ in range(len(tokens) + 1)]
    for i in range(len(tokens)):
        for j in range(i + 1, min(len(tokens), i + LONGEST) + 1):
            if j > i + 1 and tokens[j - 1][0] - tokens[j - 2][1] > 1:
                break
            if _SITE.search(text, tokens[i][0], tokens[j - 1][1]):
                ends[j].append(len(spans))
                spans.append((i, j))
    return spans, ends or [[]]


def _digits(rng: random.Random, n: int) -> str:
    return "".join(rng.choices(string.digits, k=n))


def _entity(rng: random.Random, kind: str, word: str) -> str:
    """An invented entity of ``kind`` in one of its usual written forms, or something harmless for ``other``."""
    if kind == "email":
        return f"{word}{rng.choice(['.', '_', '-', ''])}{_digits(rng, rng.randrange(1, 4))}@{word}{rng.choice(['', '7'])}.example.{rng.choice(['com', 'org'])}"
    if kind == "ip":
        return ".".join(str(rng.randrange(256)) for _ in range(4))
    if kind == "card":
        digits = _digits(rng, 15)
        digits += next(d for d in string.digits if passes_luhn(digits + d))
        return rng.choice(["", " ", "-"]).join(digits[k: k + 4] for k in range(0, 16, 4))
    if kind == "phone":
        a, b, c = _digits(rng, 3), _digits(rng, 3), _digits(rng, 4)
        return rng.choice([f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"+{a}{b}{c}", f"+49 {a} {b}{c}"])
    if kind == "secret":
        return "".join(rng.choices("0123456789abcdef" if rng.random() < 0.7 else string.ascii_letters + string.digits, k=rng.randrange(24, 65)))
    if rng.random() < 0.25:  # long numbers that are no card numbers
        digits = _digits(rng, rng.choice([15, 16, 16, 17]))
        return digits[:-1] + next(d for d in string.digits if not passes_luhn(digits[:-1] + d))
    return rng.choice([_digits(rng, rng.randrange(1, 8)), f"{rng.randrange(9)}.{rng.randrange(9)}", f"{word}{rng.randrange(99)}", f"@{word}",
                       f"{rng.randrange(1900, 2100)}-{rng.randrange(10, 13)}-{rng.randrange(10, 29)}", f"{rng.randrange(99)},{_digits(rng, 3)}",
                       f"{_digits(rng, 4)} {_digits(rng, 4)}", f"{rng.randrange(24)}:{rng.randrange(10, 60)}", f"$ {_digits(rng, 3)}.00",
                       f"{rng.randrange(9)}.{rng.randrange(9)}.{rng.randrange(9)}", " ".join(_digits(rng, 2) for _ in range(rng.randrange(3, 9)))])


def train(words: list[str], examples: int = 500, epochs: int = 12, seed: int = 0) -> SpanModel:
    """Maximum likelihood over all ways to cut each example into spans, by stochastic gradient steps."""
    rng = random.Random(seed)
    words = words or ["some", "words", "between"]
    made = []
    for n in range(examples):
        kind = [*KINDS, "other", "other", "other"][n % (len(KINDS) + 3)]
        left = " ".join(rng.choices(words, k=rng.randrange(4))) + rng.choice([" ", " ", "\n", ", "])
        right = rng.choice([" ", ". ", ", ", " | ", "!! ", "\n"]) + " ".join(rng.choices(words, k=rng.randrange(4)))
        if kind == "secret":
            quote = rng.choice(['"', "'", '"', ""])
            left += rng.choice(["token = ", "api_key: ", "secret=", "TOKEN = "]) + quote
            right = quote + right
        entity = _entity(rng, kind, re.sub(r"[^A-Za-z]", "", rng.choice(words)) or "name")
        text = left + entity + right
        tokens = [m.span() for m in _TOKEN.finditer(text)]
        spans, ends = candidates(text, tokens)
        if spans:
            values = np.array([_features(text, tokens[i][0], tokens[j - 1][1]) for i, j in spans], float)
            truth = np.zeros((len(spans), len(KINDS)))
            for k, (i, j) in enumerate(spans):
                if kind in KINDS and (tokens[i][0], tokens[j - 1][1]) == (len(left), len(left) + len(entity)):
                    truth[k, KINDS.index(kind)] = 1
            made.append((spans, ends, len(tokens), values, truth))
    weights = np.zeros((len(FEATURES), len(KINDS)))
    weights[0] = -2
    squares = np.ones_like(weights)
    for _ in range(epochs):
        rng.shuffle(made)
        for spans, ends, size, values, truth in made:
            step = values.T @ (truth - _posterior(spans, ends, size, values @ weights)) - 1e-4 * weights
            squares += step**2
            weights += step / np.sqrt(squares)
    return SpanModel(weights)


def _posterior(spans: list[tuple[int, int]], ends: list[list[int]], size: int, scores: np.ndarray) -> np.ndarray:
    """Probability of each span and kind over all cuts (forward and backward sums)."""
    whole = np.logaddexp.reduce(scores, axis=1)
    ahead, behind = np.zeros(size + 1), np.zeros(size + 1)
    for j in range(1, size + 1):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[spans[k][0]] + whole[k] for k in ends[j])])
    for j in range(size, 0, -1):
        if j == size:
            behind[:size] = -np.inf
        behind[j - 1] = np.logaddexp(behind[j - 1], behind[j])
        for k in ends[j]:
            behind[spans[k][0]] = np.logaddexp(behind[spans[k][0]], behind[j] + whole[k])
    start, end = np.array(spans).T
    return np.exp((ahead[start] + behind[end] - ahead[size])[:, None] + scores)


def train_on_sample(texts: DataFrame, text: str, sample_rows: int = 200, max_chars: int = 5_000) -> SpanModel:
    """Train with the words of about ``sample_rows`` texts (of up to ``max_chars`` characters) as surroundings."""
    usable = texts.where(F.length(text) <= max_chars)
    total = usable.count()
    draw = F.pmod(F.xxhash64(text), F.lit(1 << 40))
    rows = usable.where(draw < int((1 << 40) * min(1.0, sample_rows / max(total, 1)))).select(text).distinct().collect()
    return train(sorted({w for r in rows for w in r[0].split() if w.isalpha()})[:: max(1, len(rows) // 50)])


def all_spans(text: str | None, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The rules' spans, and those that the model adds beside them."""
    if not text or not _SITE.search(text):
        return [], []
    ruled = rule_spans(text)
    taken = sorted((a, b) for _, a, b in ruled)
    added, k = [], 0
    for kind, a, b in model.find(text):
        while k < len(taken) and taken[k][1] <= a:
            k += 1
        if not any(x < b and a < y for x, y in taken[max(0, k - 3): k + 3]):
            added.append((kind, a, b))
    return ruled, added


def redact_text(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in square brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= done:
            out += [text[done:a], f"[{kind}]"]
        done = max(done, b)
    return "".join(out) + text[done:]


_SPANS = "array<struct<kind:string,start:int,end:int,by_rule:boolean>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_rule", pa.bool_())]))


def find_personal_data(texts: DataFrame, text: str, model: SpanModel, spans: str = "spans", redact: bool = False) -> DataFrame:
    """Add column ``spans`` (replacing one of that name): kind, start and end in characters, and whether a rule found it.

    Spans are ordered by kind (as in ``KINDS``), then start. NULL and empty texts have none. With ``redact``, column
    ``text`` comes back with the spans replaced by their kind.
    """
    rows = texts.drop(spans)
    names = rows.columns
    place = names.index(text)
    shared = texts.sparkSession.sparkContext.broadcast(model)  # a few hundred weights

    def run(batches):
        for some, _ in sliced(batches, place):
            found, cleaned = [], []
            for value in some.column(place).to_pylist():
                ruled, added = all_spans(value, shared.value)
                marked = [(KINDS.index(s[0]), *s[1:], True) for s in ruled] + [(KINDS.index(s[0]), *s[1:], False) for s in added]
                found.append([{"kind": KINDS[k], "start": a, "end": b, "by_rule": r} for k, a, b, r in sorted(marked)])
                cleaned.append(redact_text(value, ruled + added) if marked else value)
            columns = list(some.columns)
            if redact:
                columns[place] = pa.array(cleaned, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, _SPANS_ARROW)], [*names, spans])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(spans, T._parse_datatype_string(_SPANS))]))
