"""Finding and removing passages of test benchmarks in training documents.

Benchmark items are cut into windows of consecutive words.  The distinct windows go to every
executor as a broadcast hash table, each document's own windows probe it where the document is
read, and a hash match counts only if the words themselves are equal.  Only hits are shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundleflat.session import broadcast_if_small, cut_lineage

WINDOW = 10
# Largest broadcast of benchmark windows, in bytes.  A larger benchmark is joined in several
# passes, each with a part of the windows that stays below this size.
BROADCAST_BYTES = 64 << 20

# Words are runs of digits, letters a-z and characters outside ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of ``text`` with A-Z in lower case; none for a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``gram_hash, gram, n, items``: every distinct window and the items that hold it.

    An item with fewer words than ``window`` is one window of its own length; an item without
    words has none.
    """
    items = benchmark.select(F.col("item_id"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    n = F.least(F.size("w"), F.lit(window))
    grams = items.select(
        "item_id",
        F.explode(
            F.transform(F.sequence(F.lit(1), F.size("w") - n + 1), lambda i: F.slice("w", i, n))
        ).alias("gram"),
    )
    return grams.groupBy(F.xxhash64("gram").alias("gram_hash"), "gram", F.size("gram").alias("n")).agg(
        F.collect_set("item_id").alias("items")
    )


def document_windows(tokens: DataFrame, n: int) -> DataFrame:
    """``doc_id, text_hash, w, start, gram_hash``: every run of ``n`` words of ``w``.

    Positions are exploded and hashed by built-in expressions without lambdas, which Spark compiles
    into one loop with the join that follows.  The words are then not copied for each position, and
    time grows with a text's length and not with the square of it.
    """
    # The outer form keeps Spark from splitting each text once more to test for emptiness.
    starts = F.when(F.size("w") >= n, F.sequence(F.lit(0), F.size("w") - n))
    placed = tokens.select("doc_id", "text_hash", "w", F.explode_outer(starts).alias("start")).where("start is not null")
    return placed.withColumn("gram_hash", F.xxhash64(*[F.get("w", F.col("start") + k) for k in range(n)]))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, text_hash, spans, items`` for each document that holds a benchmark window.

    ``spans`` lists ``(start, n)`` in words, counted from 0; ``items`` the benchmark items.
    Rows equal in ``doc_id`` and text share one result row.
    """
    grams = benchmark_windows(benchmark, window)
    size = F.sum(F.octet_length(F.array_join("gram", " ")) + 8 * F.size("items") + 64)
    lengths = grams.groupBy("n").agg(size.alias("bytes")).collect()  # at most `window` rows
    passes = max(1, math.ceil(sum(r.bytes for r in lengths) / BROADCAST_BYTES))
    tokens = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w"))

    def found(n: int, part: int) -> DataFrame:
        wanted = grams.where((F.col("n") == n) & (F.pmod("gram_hash", F.lit(passes)) == part))
        return (
            document_windows(tokens, n)
            .join(F.broadcast(wanted), "gram_hash")
            .where(F.slice("w", F.col("start") + 1, n) == F.col("gram"))
            .select("doc_id", "text_hash", F.struct("start", F.lit(n).alias("n")).alias("span"), "items")
        )

    parts = []
    for part in range(passes if lengths else 0):
        hits = reduce(DataFrame.unionAll, [found(r.n, part) for r in lengths])
        # Written before the next pass starts, so that executors hold one part of the benchmark at a time.
        parts.append(hits if passes == 1 else cut_lineage(hits, "benchmark-pass"))
    if not parts:  # a benchmark without words
        parts = [
            tokens.where(F.lit(False)).select(
                "doc_id",
                "text_hash",
                F.struct(F.lit(0).alias("start"), F.lit(0).alias("n")).alias("span"),
                F.array(F.lit(None).cast(benchmark.schema["item_id"].dataType)).alias("items"),
            )
        ]
    return (
        reduce(DataFrame.unionAll, parts)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("span").alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    )


def _with_hits(docs: DataFrame, hits: DataFrame, how: str, also: Column | None = None) -> DataFrame:
    """Join by document and text, a null ``doc_id`` included, and by the condition ``also`` if given.

    The hits are written first, so that they can be sent to the documents where they are few; the
    texts themselves then stay where they are.
    """
    same = F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.xxhash64("d.text") == F.col("h.text_hash"))
    same = same if also is None else same & also
    return docs.alias("d").join(broadcast_if_small(cut_lineage(hits, "benchmark-hits")).alias("h"), same, how)


def words_hit() -> Column:
    """How many words lie in ``spans``, each counted once."""
    return F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s.start, s.start + s.n - 1)))))


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: its words, the words inside benchmark windows, and the items found.

    A word under several windows counts once.  Null and empty texts have no words and are clean,
    an empty benchmark leaves every document clean, and a repeated row is reported each time.
    """
    hits = benchmark_hits(docs, benchmark, window).select(
        "doc_id",
        "text_hash",
        words_hit().alias("n_hit"),
        F.array_sort(F.transform("items", lambda i: i.cast("string"))).alias("items"),
    )
    counted = docs.select("doc_id", "text", F.size(words(F.col("text"))).alias("n_words"))
    n_hit = F.coalesce("h.n_hit", F.lit(0)).cast("bigint")
    items = F.coalesce("h.items", F.array().cast("array<string>"))
    return _with_hits(counted, hits, "left").select(
        "d.doc_id",
        F.col("d.n_words").cast("bigint").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",", "").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that repeat benchmark items; other rows are unchanged.

    One full window is enough.  Items shorter than a window may be everyday words, so they count
    only where benchmark words make up more than half of the document.
    """
    hits = benchmark_hits(docs, benchmark, window).select(
        "doc_id", "text_hash", F.exists("spans", lambda s: s.n >= window).alias("whole"), words_hit().alias("n_hit")
    )
    mostly = F.col("h.n_hit") * 2 > F.size(words(F.col("d.text")))
    return _with_hits(docs, hits, "left_anti", F.col("h.whole") | mostly)


def remove_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with only the benchmark passages cut out of each text.

    A hit word goes together with the characters between it and the next word; everything
    else keeps its case, punctuation and order.
    """
    any_case = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    text = F.col("d.text")
    kept = F.array_remove(F.split(text, any_case), "")
    # One more gap than words: before the first word, between words, after the last.
    gaps = F.split(text, word)
    hit = F.array_distinct(F.flatten(F.transform("h.spans", lambda s: F.sequence(s.start, s.start + s.n - 1))))
    joined = _with_hits(docs, benchmark_hits(docs, benchmark, window), "left").select(
        "d.*", kept.alias("_words"), gaps.alias("_gaps"), F.array_except(
            F.sequence(F.lit(0), F.size(kept) - 1), hit
        ).alias("_stay")
    )
    rest = F.concat(
        F.get("_gaps", F.lit(0)),
        F.array_join(F.transform("_stay", lambda i: F.concat(F.get("_words", i), F.get("_gaps", i + 1))), ""),
    )
    return joined.withColumn("text", F.when(F.col("_stay").isNull(), F.col("text")).otherwise(rest)).select(
        *docs.columns
    )
