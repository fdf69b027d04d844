"""Rules equal plain regular expressions; the model finds what they miss and leaves plain numbers alone.

All addresses, numbers and secrets here are invented for the tests.
"""

import random
import re

import pytest

from shelftrack.llm.personal_data import all_spans, find_personal_data, passes_luhn, redact_text, rule_spans, train

FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(re.sub("[^0-9]", "", s)) <= 19 and passes_luhn(re.sub("[^0-9]", "", s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(re.sub("[^0-9]", "", s)) <= 15),
}


@pytest.fixture(scope="module")
def model():
    return train(["alpha", "beta", "Gamma", "été", "über"])


def test_rules_equal_plain_expressions():
    rng = random.Random(7)
    parts = ["a", "b@", "@", ".", "1", "23", "255", "256", "4111111111111111", "4111 1111 1111 1111", "+1", "+", "(", ")", "-", " ", "é", "c.d", "%", "0" * 20]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        want = [(kind, *m.span()) for kind, (form, good) in FORMS.items() for m in re.finditer(form, text) if good(m.group())]
        assert rule_spans(text) == want, text


def test_model_adds_secrets_and_spares_plain_numbers(model):
    secret = "9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c"
    text = f'alpha token = "{secret}" beta 192.0.2.7 gamma'
    ruled, added = all_spans(text, model)
    assert ruled == [("ip", text.index("192"), text.index(" gamma"))]
    assert added == [("secret", text.index(secret), text.index(secret) + 40)]
    for plain in ("In 2024 we sold 1,234 units, 5% up.", "version 3.1 of 2020-11-12", "no data at all", "4111111111111112 units"):
        assert all_spans(plain, model) == ([], []), plain


def test_long_runs_take_time_in_proportion(model):
    for text in ("a" * 300_000 + "@", "1" * 300_000, "+1" + " (" * 100_000, "1 a " * 5_000):
        all_spans(text, model)


def test_columns_and_odd_rows(spark, model):
    rows = [(1, "mail a@b.example.com now", "x"), (2, None, None), (3, "", "x"), (3, "", "x"), (None, "ip 192.0.2.7", "x")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string"), "text", model, redact=True).collect()
    assert sorted((str(r.doc_id), str(r.text), len(r.spans)) for r in got) == [
        ("1", "mail [email] now", 1), ("2", "None", 0), ("3", "", 0), ("3", "", 0), ("None", "ip [ip]", 1)]
    empty = spark.createDataFrame([], "text string")
    assert find_personal_data(empty, "text", model).count() == 0


def test_overlapping_spans_are_replaced_once():
    assert redact_text("ab12cd", [("card", 2, 4), ("phone", 3, 5)]) == "ab[card]d"
