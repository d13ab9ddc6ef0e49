"""Phrases against a plain count of all of them."""

import collections
import random
import re

from pyspark.sql import functions as F

from strata.llm import collocations


def plain(rows, least, top):
    counts, total = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    found = collections.defaultdict(list)
    for (lang, p), a in frequent.items():
        if any(g == lang and len(q) > len(p) and 100 * b >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for (g, q), b in frequent.items()):
            continue
        score, _, l, r = min((1_000_000 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k, counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p)))
        found[lang].append((-score, -a, " ".join(p).encode(), l, r))
    return {(lang, i, p.decode(), -a, l, r, total[lang], -score) for lang, own in found.items() for i, (score, a, p, l, r) in enumerate(sorted(own)[:top], 1)}


def test_phrases_match_a_plain_count(spark):
    rng = random.Random(8)
    words = ["a", "b", "Bé", "ſ", "c d", "e", "F", "new", "york", "city", "😀", "￿"]
    rows = [(" ".join(rng.choice(words) + rng.choice(["", "", "", ".", "\n", "\t"]) for _ in range(200)), rng.choice(["en", "fr", None])) for _ in range(30)]
    rows += [("New York City, new york. " * 8, "en"), (None, "en"), ("", "de"), (" . ,", None), ("one two three " * 20_000, "es")] + [rows[0]] * 3
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, a long, phrase string")
    found = collocations.collocations(docs, least=5, top=60).collect()
    assert len(found) == len({(r.lang, r.rank) for r in found}) > 100
    assert {tuple(r) for r in found} == plain(rows, 5, 60)


def test_no_documents_and_no_frequent_phrases(spark):
    docs = spark.createDataFrame([("one two", "en")], "text string, lang string")
    assert collocations.collocations(docs).collect() == collocations.collocations(docs.where("false")).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 9_876_543_210_987, 9_876_543_210_989, 98_765_432_109_877
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(collocations.association("a", "l", "r").alias("s"), F.lit(0))
    assert row.first().s == 1_000_000 * a * a // (l * r)
