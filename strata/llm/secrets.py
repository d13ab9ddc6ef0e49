"""Secrets in texts: known forms, and random strings by character Markov models.

Passwords and keys in known forms are found by pattern.  Other long strings are
scored by two Markov models of characters, one of random strings and one of
ordinary identifiers; a string is reported when the random model explains it
better.  All work is done by SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.store import keep
from strata.session import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A run that is too short holds no shorter match either, so the lengths can stand in the patterns.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: What the Markov models judge.
STRING = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
_SPAN = "array<struct<start:int,kind:int,stop:int>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), lambda x: use(x)), F.lit(0))


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it.

    Every step combines elements twice as far apart, so the array is copied only
    as often as its size can be halved.
    """
    distances = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(distances, values, lambda done, far: F.transform(done, lambda x, i: F.when(i < far, x).otherwise(add(F.get(done, i - far), x))))


def _spans(text: Column, pattern: str, kind: int, wanted: Callable[[Column], Column] | None = None, group: int = 0) -> Column:
    """Bounds, in code points, of all matches for whose ``group`` ``wanted`` holds.

    The texts between the matches give the distance from one match to the next.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    # The text after the last match comes without a match.
    reach = F.filter(F.zip_with(found, gaps, lambda m, gap: F.length(gap) + F.length(m)), lambda n: n.isNotNull())
    span = lambda stop, own: F.struct((stop - F.length(own)).alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"))
    spans = F.zip_with(_bound(reach, lambda n: _running(n, lambda a, b: a + b)), found, span)
    if wanted:
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        spans = F.filter(F.zip_with(spans, values, lambda s, value: F.when(wanted(value), s)), lambda s: s.isNotNull())
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPAN))


def known_secrets(text: Column) -> Column:
    """Spans of assigned passwords and keys, access keys and long hexadecimal strings."""
    return F.concat(_spans(text, ASSIGN, 0, lambda value: F.length(value) >= 8, group=2), _spans(text, ACCESS, 1), _spans(text, HEX, 2))


def _apart(spans: Column) -> Column:
    """Sorted spans without the random strings that overlap a known form."""
    known = lambda s: s["kind"] < KINDS.index("random")
    # The furthest end of the known forms up to each span, and the next start of one from there on.
    ends = _bound(F.transform(spans, lambda s: F.when(known(s), s["stop"]).otherwise(0)), lambda x: _running(x, lambda a, b: F.greatest(a, b)))
    starts = F.reverse(F.transform(spans, lambda s: F.when(known(s), s["start"]).otherwise((1 << 31) - 1)))
    starts = F.reverse(_bound(starts, lambda x: _running(x, lambda a, b: F.least(a, b))))
    free = F.zip_with(spans, F.arrays_zip(ends.alias("end"), starts.alias("start")), lambda s, near: F.when(known(s) | ((near["end"] <= s["start"]) & (near["start"] >= s["stop"])), s))
    return F.filter(free, lambda s: s.isNotNull())


def _steps(string: Column) -> Column:
    """Each character with its successor, as one number below 128 * 128."""
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c))
    return _bound(codes, lambda code: F.transform(F.sequence(F.lit(1), F.size(code) - 1), lambda i: F.get(code, i - 1) * 128 + F.get(code, i)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character step, from labelled ``(string, random)``.

    Positive values speak for a random string.  Only ASCII strings of two or more
    characters count.
    """
    usable = samples.where((F.length("string") > 1) & ~F.col("string").rlike(r"[^\x00-\x7F]") & F.col("random").isNotNull())
    counts = {True: [0.5] * 128 * 128, False: [0.5] * 128 * 128}
    for r in usable.select("random", F.explode(_steps(F.col("string"))).alias("step")).groupBy("random", "step").count().collect():
        counts[r["random"]][r["step"]] += r["count"]
    rows = {random: [sum(steps[a * 128 : a * 128 + 128]) for a in range(128)] for random, steps in counts.items()}
    return [math.log(counts[True][i] / rows[True][i // 128]) - math.log(counts[False][i] / rows[False][i // 128]) for i in range(128 * 128)]


def labelled_strings(docs: DataFrame, id_column: str, text_column: str, texts: int) -> DataFrame:
    """Samples from about ``texts`` documents: values in known forms are random, plain words are not."""
    share = min(1.0, texts / max(1, docs.count()))
    text = docs.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < share * (1 << 20)).select(F.col(text_column).alias("text"))
    values = F.concat(F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)), F.regexp_extract_all("text", F.lit(ACCESS), F.lit(0)), F.regexp_extract_all("text", F.lit(HEX), F.lit(0)))
    plain = F.regexp_extract_all("text", F.lit(r"(?<![\w+/=-])[A-Za-z_]{6,}(?![\w+/=-])"), F.lit(0))
    labelled = lambda strings, random: text.select(F.explode(strings).alias("string"), F.lit(random).alias("random"))
    return labelled(values, True).where("length(string) >= 8").union(labelled(plain, False))


def find_secrets(docs: DataFrame, ratios: list[float], id_column: str = "doc_id", text_column: str = "text", least: float = 0.5) -> DataFrame:
    """Find secrets in whole texts.

    Returns ``(id_column, known, spans)`` for each row: spans in known forms, and
    those together with random strings that overlap none of them, both sorted, as
    ``(start, kind, stop)`` in code points with ``kind`` an index of ``KINDS``.
    ``least`` is the mean log-likelihood ratio of a character step from which a
    string counts as random.  A null text has no spans.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    mean = lambda s: F.aggregate(_steps(s), F.lit(0.0), lambda total, step: total + F.get(table, step)) / (F.length(s) - 1)
    found = docs.select(F.col(id_column), text.alias("text")).withColumn("known", F.array_sort(known_secrets(F.col("text"))))
    random = _spans(F.col("text"), STRING, 3, lambda s: mean(s) >= least)
    together = _bound(random, lambda r: F.when(F.size(r) == 0, F.col("known")).otherwise(_bound(F.array_sort(F.concat("known", r)), _apart)))
    return found.select(id_column, "known", together.alias("spans"))


def written(spans: str) -> Column:
    """Spans as text: ``kind:start:stop``, separated by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables: str, training_texts: int = 20_000) -> DataFrame:
    """Secrets in all documents; the models learn from about ``training_texts`` of them."""
    docs = read_table(spark, tables, "documents")
    found = keep(find_secrets(docs, train(labelled_strings(docs, "doc_id", "text", training_texts))), "secrets")
    number = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
        F.sha2(written("known"), 256).alias("base_sha256"), written("spans").alias("spans"),
    )
