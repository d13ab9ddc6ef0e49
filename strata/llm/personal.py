"""Personal data in texts: known forms, and further mentions by a skip-chain conditional random field.

E-mail and network addresses, card numbers and phone numbers in full form are found
by pattern.  The field finds what the patterns miss, such as a phone number that is
given in full once and later without its country code.  It labels the words that hold a
digit or ``@``.  Neighbouring words share a potential, and so do distant words of one
text that are alike but for punctuation and case; messages passed along both kinds of
links, which may form loops, carry a label from one mention to the others.  Words
inside a known form keep its label.

The field learns its potentials from the known forms themselves: which shapes they
have, and how labels of linked words go together.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.store import keep, type_of
from strata.session import read_table

KINDS = ("email", "ip", "card", "phone")
#: Kinds are labels 0 to 3; this one is for all other words.
OTHER = len(KINDS)
LABELS = OTHER + 1

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is tried from its first digit only: if that fails, so do the later ones.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*")
_EDGE = re.compile(r"[^\w+]*")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_NOT_ALPHANUMERIC = re.compile(r"[\W_]+")
_RUN = re.compile(r"[0-9]+|[^\W\d_]+")

#: Shorter words are too common to link their repetitions.
SHORTEST_LINKED = 6
_SHAPES, _MOST_DIGITS = 4096, 20
FEATURES = _SHAPES + _MOST_DIGITS + 1 + 3
Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def known_spans(text: str) -> list[Span]:
    """``(kind, start, stop)`` of all full forms, by kind and start."""
    found = [(0, *bounds) for bounds in _emails(text)]
    byte = lambda part: len(value := part.lstrip("0")) < 4 and int(value or 0) < 256
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(map(byte, m[0].split(".")))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(d)]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


@dataclass
class Words:
    """The words of a batch that may be personal data, and the links between them."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    label: np.ndarray  # A kind where a known form covers the word, else OTHER.
    features: np.ndarray
    chain: np.ndarray  # Pairs of neighbours.
    skips: np.ndarray  # Pairs of distant words that are alike.


def _features(word: str) -> tuple[int, int, int]:
    """The word's shape, number of digits, and whether it has a card number's check digit."""
    digits = _NOT_DIGIT.sub("", word)
    shape = _RUN.sub(lambda m: str(m.end() - m.start()) if m[0][0] in "0123456789" else "a", word)
    check = 1 + _luhn(digits) if 16 <= len(digits) <= 19 else 0
    return zlib.crc32(shape.encode()) % _SHAPES, _SHAPES + min(len(digits), _MOST_DIGITS), _SHAPES + _MOST_DIGITS + 1 + check


def _label(known: list[Span], starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The first kind with a form that overlaps the word."""
    labels = np.full(len(starts), OTHER)
    for kind in reversed(range(OTHER)):
        if bounds := [(a, b) for k, a, b in known if k == kind]:
            first, last = np.array(bounds).T
            near = np.searchsorted(last, starts, side="right")
            labels[(near < len(first)) & (first[np.minimum(near, len(first) - 1)] < stops)] = kind
    return labels


def find_words(texts: list[tuple[str, list[Span]]]) -> Words:
    """Words with a digit or ``@`` of all texts, with their known forms."""
    where, starts, stops, labels, features, chain, skips = [], [], [], [], [], [], []
    for number, (text, known) in enumerate(texts):
        first, alike, before = len(starts), {}, -2
        for m in _WORD.finditer(text):
            word = m[0]
            start = m.start() + _EDGE.match(word).end()
            stop = m.end() - _EDGE.match(word[::-1]).end()
            if start >= stop:
                continue
            word = text[start:stop]
            own = len(starts)
            if before >= 0 and not text[before : m.start()].strip(" \t\n\x0b\x0c\r"):
                chain.append((own - 1, own))
            before = m.end()
            if len(key := _NOT_ALPHANUMERIC.sub("", word).lower()) >= SHORTEST_LINKED:
                alike.setdefault(key, []).append(own)
            where.append(number)
            starts.append(start)
            stops.append(stop)
            features.append(_features(word))
        found = _label(known, np.array(starts[first:], dtype=int), np.array(stops[first:], dtype=int))
        labels.append(found)
        for group in alike.values():
            if len(group) > 1:
                # All are linked with one of them, if possible with one whose label is known.
                centre = next((i for i in group if found[i - first] != OTHER), group[0])
                skips += [(centre, i) for i in group if i != centre]
    pairs = lambda links: np.array(links, dtype=int).reshape(-1, 2)
    whole = lambda values: np.array(values, dtype=int)
    return Words(whole(where), whole(starts), whole(stops), np.concatenate([*labels, whole([])]).astype(int), whole(features).reshape(-1, 3), pairs(chain), pairs(skips))


@dataclass(frozen=True)
class PersonalDataModel:
    """Log potentials of features with labels, of neighbours and of distant words that are alike."""

    features: np.ndarray
    chain: np.ndarray
    skips: np.ndarray


def _log_sum(x: np.ndarray) -> np.ndarray:
    top = x.max(axis=1, keepdims=True)
    return top + np.log(np.exp(x - top).sum(axis=1, keepdims=True))


def infer(words: Words, model: PersonalDataModel, rounds: int = 50, close: float = 1e-3) -> np.ndarray:
    """Probability of each label for each word, by messages along all links until they settle."""
    own = model.features[words.features].sum(axis=1)
    own[words.label != OTHER] = -1e6
    own[np.arange(len(own)), words.label] = np.where(words.label != OTHER, 0, own[:, OTHER])
    links = np.concatenate([words.chain, words.skips])
    # Every link carries messages both ways; the second half goes back.
    source, target = np.concatenate([links, links[:, ::-1]]).T
    forth = [np.broadcast_to(p, (n, LABELS, LABELS)) for p, n in ((model.chain, len(words.chain)), (model.skips, len(words.skips)))]
    potential = np.concatenate([*forth, *(p.transpose(0, 2, 1) for p in forth)])
    messages = np.zeros((len(source), LABELS))
    back = np.roll(np.arange(len(source)), len(links))
    for _ in range(rounds if len(links) else 0):
        belief = own.copy()
        np.add.at(belief, target, messages)
        sent = (belief[source] - messages[back])[:, :, None] + potential
        top = sent.max(axis=1)
        sent = top + np.log(np.exp(sent - top[:, None]).sum(axis=1))
        sent -= _log_sum(sent)
        change = np.abs(np.exp(sent) - np.exp(messages - _log_sum(messages))).max()
        messages = (messages + sent) / 2
        if change < close:
            break
    np.add.at(own, target, messages)
    return np.exp(own - _log_sum(own))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word its features, the labels of linked words (-1: none) and its own label.

    Each word comes again without its links, and a repeated one also without all but
    the word it repeats, so that each kind of evidence is learned on its own too.
    """
    for batch in batches:
        words = find_words([(t, known_spans(t)) for t in batch.column(0).to_pylist()])
        near = np.full((len(words.label), 3), -1)
        near[words.chain[:, 1], 0] = words.label[words.chain[:, 0]]
        near[words.chain[:, 0], 1] = words.label[words.chain[:, 1]]
        near[words.skips[:, 0], 2] = words.label[words.skips[:, 1]]
        near[words.skips[:, 1], 2] = words.label[words.skips[:, 0]]
        repeated = near[:, 2] >= 0
        alike = np.where(np.arange(6) < 5, -1, near[:, 2:])
        every = [np.column_stack([words.features, near]), np.column_stack([words.features, np.full_like(near, -1)]), alike[repeated]]
        rows = np.column_stack([np.concatenate(every), np.concatenate([words.label, words.label, words.label[repeated]])])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()) for c in rows.T], names=list("abclrsy"))


def fit(rows: np.ndarray, counts: np.ndarray, steps: int = 400, cost: float = 1e-4) -> PersonalDataModel:
    """Potentials with the highest pseudo-likelihood: each label given its features and the labels around it."""
    features, (left, right, skip), label = rows[:, :3], rows[:, 3:6].T, rows[:, 6]
    # Feature weights, then a row for each label of the left and right neighbour and of a word that is alike.
    weights = np.zeros((FEATURES + 3 * LABELS + 1, LABELS))
    blank = len(weights) - 1
    context = [np.where(x < 0, blank, FEATURES + i * LABELS + x) for i, x in enumerate((left, right, skip))]
    active = np.column_stack([np.where(features < 0, blank, features), *context])
    share = counts / counts.sum()
    truth = np.eye(LABELS)[label]
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        score = weights[active].sum(axis=1)
        error = (np.exp(score - _log_sum(score)) - truth) * share[:, None]
        slope = cost * weights
        for column in active.T:
            np.add.at(slope, column, error)
        slope[blank] = 0
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    after, before, alike = weights[FEATURES:blank].reshape(3, LABELS, LABELS)
    return PersonalDataModel(weights[:FEATURES], (after + before.T) / 2, (alike + alike.T) / 2)


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", texts: int = 20_000) -> PersonalDataModel:
    """Learn from about ``texts`` whole texts, chosen by a hash of the id.

    Without any word that holds a digit or ``@`` the field finds nothing.
    """
    share = min(1.0, texts / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < share * (1 << 20)).where(F.col(text_column).rlike("[0-9@]")).select(text_column)
    names = list("abclrsy")
    found = sample.mapInArrow(_examples, ", ".join(f"{n} int" for n in names)).groupBy(names).count().toPandas()
    if found.empty:
        weights = np.zeros((FEATURES, LABELS))
        weights[:, OTHER] = 10
        return PersonalDataModel(weights, np.zeros((LABELS, LABELS)), np.zeros((LABELS, LABELS)))
    found = found.sort_values(names)
    return fit(found[names].to_numpy(), found["count"].to_numpy(dtype=float))


def further_spans(words: Words, model: PersonalDataModel, least: float) -> list[tuple[int, Span]]:
    """Text number and span of neighbouring words that surely have the same kind but no known form."""
    if not len(words.label):
        return []
    chances = infer(words, model)
    kind = np.where((chances.max(axis=1) >= least) & (words.label == OTHER), chances.argmax(axis=1), OTHER)
    joined = np.zeros(len(kind), dtype=bool)
    joined[words.chain[:, 1]] = kind[words.chain[:, 0]] == kind[words.chain[:, 1]]
    found: list[tuple[int, Span]] = []
    for i in np.flatnonzero(kind != OTHER):
        text, start, stop = int(words.text[i]), int(words.start[i]), int(words.stop[i])
        if joined[i]:
            start = found.pop()[1][1]
        found.append((text, (int(kind[i]), start, stop)))
    return found


_SPANS = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())]))


def _find(model: PersonalDataModel, least: float):
    def spans(lists: list[list[Span]]) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "stop"), s)) for s in sorted(own)] for own in lists], _SPANS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: list[list[Span]] = [[] for _ in range(len(batch))]
            numbers, texts = [], []
            for i, value in enumerate(batch.column(1)):
                text = value.as_py()
                if text and re.search("[0-9@]", text):
                    known[i] = known_spans(text)
                    numbers.append(i)
                    texts.append((text, known[i]))
            everything = [list(own) for own in known]
            for number, span in further_spans(find_words(texts), model, least):
                everything[numbers[number]].append(span)
            yield pa.RecordBatch.from_arrays([batch.column(0), spans(known), spans(everything)], names=["id", "known", "spans"])

    return run


def find_personal_data(docs: DataFrame, model: PersonalDataModel, id_column: str = "doc_id", text_column: str = "text", least: float = 0.9) -> DataFrame:
    """Find personal data in whole texts.

    Returns ``(id_column, known, spans)`` for each row: known forms, and those together
    with what the field adds, as ``(kind, start, stop)`` in code points with ``kind``
    an index of ``KINDS``.  ``least`` is the probability from which a word counts.  A null
    or empty text has no spans; rows that share an id are treated apart.
    """
    span = "array<struct<kind:int,start:int,stop:int>>"
    found = docs.select(id_column, text_column).mapInArrow(_find(model, least), f"id {type_of(docs, id_column)}, known {span}, spans {span}")
    return found.withColumnRenamed("id", id_column)


def written(spans: str) -> Column:
    """Spans as text: ``kind:start:stop``, separated by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of the known forms, and all spans."""
    docs = read_table(spark, tables, "documents")
    found = keep(find_personal_data(docs, train(docs)), "personal-data")
    # A second parameter of the lambda, even one with a default, would receive the span's place in the array.
    number = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    numbers = [number(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *numbers, F.sha2(written("known"), 256).alias("base_sha256"), written("spans").alias("spans"))
