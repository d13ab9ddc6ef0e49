"""Personal data: known forms against their plain patterns, and further mentions found by the field.

All addresses and numbers are made up for these tests.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from strata.llm import personal


def luhn(digits):
    return sum(int(x) for i, d in enumerate(reversed(digits)) for x in str(int(d) * (1 + i % 2))) % 10 == 0


def plain(text):
    """Known forms by the patterns as they read, without any care for long texts."""
    number = lambda m: re.sub("[^0-9]", "", m[0])
    spans = lambda kind, pattern, good: [(kind, *m.span()) for m in re.finditer(pattern, text) if good(m)]
    return (
        spans(0, r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool)
        + spans(1, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split(".")))
        + spans(2, r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(number(m)) <= 19 and luhn(number(m)))
        + spans(3, r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(number(m)) <= 15)
    )


def card(rng):
    body = "".join(rng.choice("0123456789") for _ in range(15))
    return next(body + d for d in "0123456789" if luhn(body + d))


def text_with_contacts(rng):
    words = [rng.choice(["alpha", "beta", "gamma", "12", "2019", "x7", "delta,"]) for _ in range(60)]
    for _ in range(3):
        phone = f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
        contact = rng.choice([phone, card(rng), f"user.{rng.randrange(99)}@mail{rng.randrange(9)}.example.com", f"10.20.{rng.randrange(99)}.40"])
        for _ in range(rng.randrange(1, 4)):
            words[rng.randrange(60)] = contact
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, text_with_contacts(rng)) for i in range(400)], "doc_id long, text string")
    return personal.train(docs)


def test_known_forms_match_their_patterns():
    rng = random.Random(1)
    parts = ["a.b", "@", "x-y", ".", "com", "_", "é", " ", "-", "+", "(", ")", "1", "25", "255", "256", "4111", "1111 1111", "+49 170", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 40)))
        assert personal.known_spans(text) == plain(text), text


def test_very_long_texts_take_linear_time():
    for piece in ("a", "1", "1.", "a@", "+1(", "1 ", "é1"):
        text = piece * (500_000 // len(piece))
        personal.find_words([(text, personal.known_spans(text))])


def test_repeated_mentions_take_the_label_of_the_full_form(model):
    full = "Call +1 (212) 555-7713 today. "
    rare = full + "alpha beta " * 500 + "or 555-7713, or 555.7713 again; "
    texts = [rare, "alpha 12 beta 2019 x7"]
    words = personal.find_words([(t, personal.known_spans(t)) for t in texts])
    found = [(texts[n][a:b], k) for n, (k, a, b) in personal.further_spans(words, model, 0.9)]
    assert found == [("555-7713", 3), ("555.7713", 3)]


def test_messages_give_exact_chances_on_a_tree(model):
    text = "x 77-12 12 beta 98-7654 alpha 98.7654 +1 (212) 555-7713"
    words = personal.find_words([(text, personal.known_spans(text))])
    chances, n = personal.infer(words, model, rounds=200, close=1e-9), len(words.label)
    every = np.stack(np.meshgrid(*[range(personal.LABELS)] * n, indexing="ij"), axis=-1).reshape(-1, n)
    fixed = words.label != personal.OTHER
    every = every[(every[:, fixed] == words.label[fixed]).all(axis=1)]
    own = model.features[words.features].sum(axis=1)
    score = sum(own[i, every[:, i]] for i in np.flatnonzero(~fixed))
    for links, potential in ((words.chain, model.chain), (words.skips, model.skips)):
        score = score + sum(potential[every[:, a], every[:, b]] for a, b in links)
    weight = np.exp(score - score.max())
    expected = np.stack([np.bincount(every[:, i], weight, personal.LABELS) / weight.sum() for i in range(n)])
    assert len(words.skips) == 1 and np.allclose(chances, expected, atol=1e-5)


def test_rows_in_rows_out(spark, model):
    rng = random.Random(5)
    texts = [None, "", "no digits", "mail a.b@c.example now"] + [text_with_contacts(rng) for _ in range(20)]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(3, texts[3], 0, "x"), (None, texts[3], 1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id long, known string")
    found = personal.find_personal_data(docs, model).select("doc_id", "known", "spans", personal.written("known").alias("w")).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, [tuple(s) for s in r.known]) for r in found) == sorted((r[0] is None, r[0] or 0, plain(r[1] or "")) for r in rows)
    assert all(set(r.known) <= set(r.spans) for r in found)
    assert [r.w for r in found if r.doc_id == 3] == ["email:5:18"] * 2
    nothing = docs.where("false")
    assert personal.find_personal_data(nothing, personal.train(nothing)).collect() == []


def test_each_kind_is_counted_on_its_own(spark, tmp_path):
    texts = ["a.b@c.example, d@e.example and f@g.example", "10.0.0.1 or +1 (212) 555-7713 or 10.0.0.2", "4111 1111 1111 1111", "none", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in personal.document_personal_data(spark, str(tmp_path)).collect()}
    counts = [(r.n_email, r.n_ip, r.n_card, r.n_phone) for _, r in sorted(found.items())]
    assert counts == [(3, 0, 0, 0), (0, 2, 0, 1), (0, 0, 1, 0), (0, 0, 0, 0), (0, 0, 0, 0)]
    for i, text in enumerate(texts):
        spans = ",".join(f"{personal.KINDS[kind]}:{start}:{stop}" for kind, start, stop in plain(text or ""))
        assert found[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
