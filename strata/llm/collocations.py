"""Phrases whose words occur together more often than apart, in each group of documents.

Only the longest windows are counted: every word with the words that follow it in
its piece of text, fewer where the piece ends.  The count of a shorter phrase is the
sum over the windows that begin with it, which one ROLLUP gives for all lengths, so
shorter phrases never leave the texts a second time.

Windows are counted in batches where the texts are read, and travel once.  All windows
that share everything but their last word meet in one task, which therefore knows
which of them are rare and passes only the shorter part of those on.  Beginnings that
make up a large part of a sample are spread over many tasks instead.
"""

from __future__ import annotations

import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.store import keep
from strata.session import read_table

UNKNOWN = "und"
#: What ends a piece becomes a line feed, a tab a space, and A to Z lower case.
_PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + b".,;:!?\x0b\x0c\r\t", string.ascii_lowercase.encode() + b"\n" * 9 + b" ")
#: Windows counted at a time; it bounds a task's memory.
AT_ONCE = 400_000
#: The best phrases of a group are found in this many parts of it first.
PARTS = 64
#: Texts in the sample that shows which beginnings are very frequent, and their least share of it.
SAMPLE, FREQUENT = 2_000, 1 / 500


def _beginning(window: bytes, longest: int) -> bytes:
    """A full window without its last word; a shorter one as it is."""
    return window[: window.rindex(b" ")] if window.count(b" ") == longest - 1 > 0 else window


def _windows(longest: int, buckets: int, frequent: frozenset[tuple[str, bytes]]):
    """Rows ``(bucket, grp, phrase, a)`` with each distinct window of a batch and its count.

    Windows with the same beginning have the same bucket.  Those with a ``frequent``
    beginning are dealt out by their last word, too, to buckets of their own.
    """

    def pack(grp: str, counts: Counter[bytes]) -> pa.RecordBatch:
        windows = list(counts)
        begins = [_beginning(window, longest) for window in windows]
        code = [buckets + zlib.crc32(w) % buckets if (grp, b) in frequent else zlib.crc32(b) % buckets for w, b in zip(windows, begins)]
        columns = [pa.array(code, pa.int32()), pa.array([grp] * len(code), pa.string()), pa.array(windows, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["bucket", "grp", "phrase", "a"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted: dict[str, Counter[bytes]] = defaultdict(Counter)
            for grp, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                counts = counted[grp]
                for piece in text.as_py().translate(_PLAIN).split(b"\n"):
                    words = piece.split()
                    counts.update([b" ".join(words[i : i + longest]) for i in range(len(words))])
                    if len(counts) > AT_ONCE:
                        yield pack(grp, counts)
                        counts.clear()
            yield from (pack(grp, counts) for grp, counts in counted.items())

    return run


def count_windows(docs: DataFrame, longest: int, buckets: int, frequent: frozenset[tuple[str, bytes]] = frozenset()) -> DataFrame:
    """``(bucket, grp, phrase, a)``: windows of ``(grp, text)`` rows with partial counts, together by bucket."""
    return docs.mapInArrow(_windows(longest, buckets, frequent), "bucket int, grp string, phrase string, a bigint").repartition("bucket")


def frequent_beginnings(docs: DataFrame, longest: int) -> frozenset[tuple[str, bytes]]:
    """Beginnings of windows that make up a large share of a sample, 500 at most."""
    sample = docs.sample(min(1.0, SAMPLE / max(1, docs.count())), seed=1)
    begins = F.when(_words("phrase") == longest, F.substring_index("phrase", " ", max(1, longest - 1))).otherwise(F.col("phrase"))
    counts = keep(count_windows(sample, longest, 64).groupBy("grp", begins.alias("begins")).agg(F.sum("a").alias("a")), "window-sample")
    least = (counts.agg(F.sum("a")).first()[0] or 0) * FREQUENT
    return frozenset((r["grp"], r["begins"].encode()) for r in counts.where(F.col("a") > least).collect())


def _words(phrase: str) -> Column:
    return F.length(phrase) - F.length(F.replace(phrase, F.lit(" "), F.lit(""))) + 1


def phrase_counts(docs: DataFrame, text_column: str, group_column: str, longest: int, least: int) -> DataFrame:
    """``(grp, size, phrase, a)``: phrases of up to ``longest`` words that occur ``least`` times or more.

    Each group's number of words is its row of size 0.
    """
    texts = docs.select(F.coalesce(F.col(group_column).cast("string"), F.lit(UNKNOWN)).alias("grp"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    buckets = 32 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    windows = count_windows(texts, longest, buckets, frequent_beginnings(texts, longest))
    total = F.sum("a").alias("a")
    # A filter on the phrase would move below the shuffle, which both uses of the windows share.
    full = windows.groupBy("bucket", "grp", "phrase").agg(F.sum(F.when(_words("phrase") == longest, F.col("a"))).alias("a")).where(F.col("a") >= least)

    columns = [f"w{i}" for i in range(1, longest)]
    begins = windows.groupBy("bucket", "grp", F.substring_index("phrase", " ", longest - 1).alias("phrase")).agg(total)
    words = begins.select("*", F.split("phrase", " ").alias("words"))
    # A rare beginning only counts for the shorter ones; a spread one may be rare in this bucket alone.
    stays = (F.col("a") >= least) | (F.col("bucket") >= buckets)
    parts = [F.get("words", F.lit(i)).alias(name) for i, name in enumerate(columns)]
    parts[-1] = F.when(stays, F.get("words", F.lit(longest - 2))).alias(columns[-1])
    sums = words.select("grp", "a", *parts).rollup("grp", *columns).agg(F.grouping_id().alias("over"), total).where("grp IS NOT NULL")
    # A column that is summed over has its bit set; null in any other column stands for no word.
    size = F.lit(longest - 1) - F.bit_count("over")
    shorter = sums.select("grp", size.alias("size"), F.concat_ws(" ", *columns).alias("phrase"), "a", F.size(F.array_compact(F.array(*columns))).alias("words"))
    shorter = shorter.where((F.col("words") == F.col("size")) & ((F.col("a") >= least) | (F.col("size") == 0))).drop("words")
    return shorter.union(full.select("grp", F.lit(longest), "phrase", "a"))


def association(a: str, l: str, r: str) -> Column:
    """``floor(1000000 * a * a / (l * r))``, exact while ``a`` is below 10 ** 16."""
    a, l, r = (f"cast({x} AS decimal(19, 0))" for x in (a, l, r))
    return F.expr(f"({a} * {a} * 1000000) DIV ({l} * {r})")


def collocations(docs: DataFrame, text_column: str = "text", group_column: str = "lang", longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each group by association.

    A phrase of 2 to ``longest`` words that occurs ``a`` times, ``least`` or more, is
    cut in two in every way; the cut with the lowest score counts.  A phrase is left
    out if a longer one that contains it occurs in ``covered`` percent of its cases.
    Returns ``(group_column, rank, phrase, a, l, r, n, score)``: ``l`` and ``r`` count
    the two parts and ``n`` all words of the group.  Null and empty texts have no
    words, a null group is ``und``, and repeated rows count each time.
    """
    counts = keep(phrase_counts(docs, text_column, group_column, longest, least), "phrases")
    phrases = counts.where("size > 1")
    part = lambda name, count: counts.where("size > 0").select("grp", F.col("phrase").alias(name), F.col("a").alias(count))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', k)")).withColumn("tail", F.expr("substring_index(phrase, ' ', k - size)"))
    cuts = cuts.join(part("head", "l"), ["grp", "head"]).join(part("tail", "r"), ["grp", "tail"])
    weakest = F.min(F.struct(association("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("grp", "phrase", "a").agg(weakest).select("grp", "phrase", "a", "cut.*")

    inner = "flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> array_join(slice(split(phrase, ' '), i, n), ' '))))"
    inside = counts.where("size > 2").select("grp", F.explode(F.expr(inner)).alias("phrase"), F.col("a").alias("longer")).groupBy("grp", "phrase").agg(F.max("longer").alias("longer"))
    free = scored.join(inside, ["grp", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))

    # Each part of a group gives its best phrases first, so no task sorts a whole group.
    first = "row_number() OVER (PARTITION BY {} ORDER BY score DESC, a DESC, phrase)".format
    best = free.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).withColumn("rank", F.expr(first("grp, part"))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.expr(first("grp")).cast("bigint")).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("grp", F.col("a").alias("n"))
    return best.join(words, "grp").select(F.col("grp").alias(group_column), "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(read_table(spark, tables, "documents"))
