"""Finding collocations: phrases of a few words that occur together more often than their parts suggest.

Frequent phrases are mined by Toivonen's method.  A sample of the documents proposes phrases.  All
documents are then searched for these and their negative border: every phrase whose parts, without
its first and without its last word, are both proposed.  A frequent phrase that was not proposed
opens phrases which were left out.  A last pass counts them, and whatever they open in turn, so that
nothing is left.  The sample thus decides how much each pass counts, never what is found.

Most of the border is rare.  So its phrases are first added up in buckets, by a few bytes of their
codes, and only those in buckets that reach the least count are then counted exactly, by their words.

What is proposed goes to the tasks as a table of bits of a fixed size.  Two phrases may share a
bit; then some phrase is counted in vain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from bundleflat.session import broadcast_if_small, cut_lineage

LONGEST = 4  # words in a phrase
MIN_COUNT = 30
SAMPLE_SHARE = 0.05
BITS = 1 << 27  # of the table of proposed phrases: 16 MB
# Phrases are added up in 2^32 buckets, one for each value of four bytes: so many parts, and so many buckets in each.
BUCKET_PARTS, PART_BUCKETS = 1 << 12, 1 << 20
WORDS_AT_ONCE = 1 << 20
UNKNOWN_LANGUAGE = "und"

# A language and a phrase in one text, parted by the last tab: no phrase holds one.
COUNTS = "key string, n bigint"
# Buckets of one part, three bytes each, and how many phrases fell into each, four bytes each.
BUCKETS = "part int, buckets binary, n binary"

# A-Z in lower case; signs and line ends that part a text into pieces all become full stops.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")


def words_and_stops(text: str | None) -> list[bytes]:
    """The words of ``text``, with a full stop between pieces."""
    return (text or "").encode().translate(_FOLD).replace(b".", b" . ").split()


class _Numbers(dict):
    """Words to numbers, given out as words are first looked up; 0 is the full stop."""

    def __init__(self) -> None:
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _joined(codes: np.ndarray, word_codes: np.ndarray) -> np.ndarray:
    """Codes of phrases, from those of their first words and of their last word."""
    mixed = (codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + word_codes
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def phrase_codes(keys: list[bytes]) -> np.ndarray:
    """The code of every phrase, as its occurrences in texts have it."""
    codes = np.zeros(len(keys), np.uint64)
    by_word = np.zeros((len(keys), LONGEST), np.uint64)
    sizes = np.zeros(len(keys), int)
    for row, key in enumerate(keys):
        lang, phrase = key.rsplit(b"\t", 1)
        words = phrase.split(b" ")
        sizes[row] = len(words)
        by_word[row, : len(words)] = _word_codes(lang, words)
    codes = by_word[:, 0]
    for k in range(1, LONGEST):
        codes = np.where(sizes > k, _joined(codes, by_word[:, k]), codes)
    return codes


def _word_codes(lang: bytes, words: Iterable[bytes]) -> np.ndarray:
    return np.array([xxh3_64_intdigest(word, 0) for word in words], np.uint64) ^ np.uint64(xxh3_64_intdigest(lang, 1))


def _has(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = codes % np.uint64(len(bits) * 8)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _packed(ends: np.ndarray, content: bytes) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(content)])


class PhraseCounter:
    """Counts phrases in texts of one language.

    With ``bits`` only those are counted whose parts are both proposed there, except for single
    words, which always are.  With ``done`` as well, the bits of an earlier pass, those phrases are
    counted that it left out, if each part is proposed or was left out like them.  Of all these, only
    phrases with a bit in ``likely`` are counted, if that is given.
    """

    def __init__(
        self, lang: str, bits: np.ndarray | None = None, done: np.ndarray | None = None, likely: np.ndarray | None = None
    ) -> None:
        self.lang, self.bits, self.done, self.likely = lang, bits, done, likely
        self.reset()

    def reset(self) -> None:
        self.numbers, self.texts, self.size = _Numbers(), [], 0

    def add(self, text: str | None) -> None:
        found = words_and_stops(text)
        for start in range(0, len(found), WORDS_AT_ONCE):
            # Longer texts go in parts that share their last words; those are counted once.
            part = found[max(0, start - LONGEST + 1) : start + WORDS_AT_ONCE]
            self.texts.append((np.fromiter(map(self.numbers.__getitem__, part), np.int64, len(part)), min(start, LONGEST - 1)))
            self.size += len(part)

    def counts(self) -> Iterator[pa.RecordBatch]:
        """``COUNTS`` of all texts added since the last call."""
        if not self.size:
            return
        ids, fresh, words, word_codes = self._take()
        if self.done is None:
            seen = np.bincount(ids[fresh], minlength=len(words))
            some = np.flatnonzero(seen[1:]) + 1
            yield self._batch(words.take(pa.array(some)), seen[some])
        for length, places, _ in self._chosen(ids, fresh, word_codes):
            yield self._phrases(length, ids, places, words)

    def buckets(self) -> Iterator[pa.RecordBatch]:
        """``BUCKETS`` of the phrases of two words and more in all texts added since the last call."""
        if not self.size:
            return
        ids, fresh, _, word_codes = self._take()
        found = [codes for _, _, codes in self._chosen(ids, fresh, word_codes)]
        if not found:
            return
        bucket, n = np.unique(np.concatenate(found).astype(np.uint32), return_counts=True)
        parts, first = np.unique(bucket // PART_BUCKETS, return_index=True)
        ends = np.append(first, len(bucket)).astype(np.int32)
        low = (bucket % PART_BUCKETS).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
        packed = [_packed(ends * 3, low.tobytes()), _packed(ends * 4, n.astype("<u4").tobytes())]
        yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), *packed], ["part", "buckets", "n"])

    def _take(self) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
        """The words of all texts in a row, as numbers; where a phrase may end; the words and their codes."""
        stop = np.zeros(1, np.int64)
        ids = np.concatenate([part for numbers, _ in self.texts for part in (numbers, stop)] + [np.zeros(LONGEST, np.int64)])
        # Where a phrase may end: not within words that an earlier part has counted.
        fresh = np.ones(len(ids), bool)
        at = 0
        for numbers, known in self.texts:
            fresh[at : at + known] = False
            at += len(numbers) + 1
        words = pa.array(list(self.numbers), pa.binary())
        word_codes = _word_codes(self.lang.encode(), self.numbers)
        self.reset()
        return ids, fresh, words, word_codes

    def _chosen(self, ids: np.ndarray, fresh: np.ndarray, word_codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length the places of the phrases to count, and their codes."""
        in_place = word_codes[ids]
        # All arrays have an entry for each place, about the phrase of the current length that begins there.
        codes, inside, left_out = in_place, ids != 0, np.zeros(len(ids), bool)
        for length in range(2, LONGEST + 1):
            n = len(ids) - length + 1
            chosen = inside = inside[:n] & (ids[length - 1 :] != 0)
            # A phrase's parts begin at its own place and at the next one.
            if self.bits is not None:
                parts = _has(self.bits, codes) | left_out
                chosen = chosen & parts[:n] & parts[1 : n + 1]
            left_out = np.zeros(n, bool)
            if self.done is not None:
                counted = _has(self.done, codes)
                chosen = left_out = chosen & ~(counted[:n] & counted[1 : n + 1])
            codes = _joined(codes[:n], in_place[length - 1 :])
            places = np.flatnonzero(chosen & fresh[length - 1 :])
            if self.likely is not None:
                places = places[_has(self.likely, codes[places])]
            if len(places):
                yield length, places, codes[places]

    def _phrases(self, length: int, ids: np.ndarray, places: np.ndarray, words: pa.Array) -> pa.RecordBatch:
        """Counts of the phrases at ``places``, told apart by their words, not by their codes."""
        key, bound = ids[places], len(words)
        for step in range(1, length):
            if bound * len(words) >= 1 << 63:  # number the phrases so far, so that another word fits
                key = np.unique(key, return_inverse=True)[1]
                bound = len(key)
            key, bound = key * len(words) + ids[places + step], bound * len(words)
        _, first, n = np.unique(key, return_index=True, return_counts=True)
        first = places[first]
        return self._batch(pc.binary_join_element_wise(*[words.take(pa.array(ids[first + k])) for k in range(length)], b" "), n)

    def _batch(self, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        keys = pc.binary_join_element_wise(pa.scalar(self.lang.encode()), phrases, b"\t").cast(pa.string())
        return pa.RecordBatch.from_arrays([keys, pa.array(n.astype(np.int64))], ["key", "n"])


def _count(docs: DataFrame, schema: str, counts: Callable[[PhraseCounter], Iterator[pa.RecordBatch]], *bits: np.ndarray | None) -> DataFrame:
    """What ``counts`` gives for the texts in ``docs`` (``lang, text``), for the bits see :class:`PhraseCounter`.

    Tasks count some million words at a time, so that what they send on is already added up.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bits)  # a fixed size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, PhraseCounter] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = counters.get(lang) or counters.setdefault(lang, PhraseCounter(lang, *shared.value))
                size -= own.size
                own.add(text)
                size += own.size
                if size >= WORDS_AT_ONCE:
                    for counter in counters.values():
                        yield from counts(counter)
                    counters, size = {}, 0
        for counter in counters.values():
            yield from counts(counter)

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    return texts.mapInArrow(count, schema)


def count_phrases(
    docs: DataFrame, bits: np.ndarray | None = None, done: np.ndarray | None = None, likely: np.ndarray | None = None
) -> DataFrame:
    """``COUNTS`` of the phrases in ``docs`` (``lang, text``) and their ``words``, for the bits see :class:`PhraseCounter`."""
    # Tasks have little left to add up before the shuffle, so the rows are sent on as they come.
    found = _count(docs, COUNTS, PhraseCounter.counts, bits, done, likely).repartition("key").groupBy("key").agg(F.sum("n").alias("n"))
    return found.withColumn("words", F.size(F.split(F.substring_index("key", "\t", -1), " ", -1)))


def likely_phrases(docs: DataFrame, min_count: int, bits: np.ndarray | None = None) -> np.ndarray:
    """A table of bits with that of every phrase of two words and more which occurs ``min_count`` times.

    Phrases are added up in buckets, so a few others are in it too, but none is missing."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, np.zeros(PART_BUCKETS, np.int64)

        def places() -> pa.RecordBatch:
            found = np.flatnonzero(total >= min_count) + (part or 0) * PART_BUCKETS
            return pa.RecordBatch.from_arrays([pa.array(found % BITS)], ["place"])

        for batch in batches:
            for own, buckets, n in zip(*(column.to_pylist() for column in batch.columns)):
                if own != part:
                    yield places()
                    part = own
                    total[:] = 0
                low = np.frombuffer(buckets, np.uint8).reshape(-1, 3).astype(np.int64) @ np.array([1, 1 << 8, 1 << 16])
                total[low] += np.frombuffer(n, "<u4")  # a row has each bucket once
        yield places()

    found = _count(docs, BUCKETS, PhraseCounter.buckets, bits).repartition("part").sortWithinPartitions("part")
    return _bit_table(found.mapInArrow(full, "place bigint"), BITS)


def phrase_bits(phrases: DataFrame, size: int = BITS) -> np.ndarray:
    """A table of ``size`` bits with that of every phrase set.  Its size does not depend on the phrases."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = phrase_codes(batch.column(0).cast(pa.binary()).to_pylist()) % np.uint64(size)
            yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int64))], ["place"])

    return _bit_table(phrases.select("key").mapInArrow(places, "place bigint"), size)


def _bit_table(places: DataFrame, size: int) -> np.ndarray:
    """A table of ``size`` bits in which those at ``places`` (``place``) are set."""
    bit = F.expr("shiftleft(1L, int(place % 64))")
    parts = places.groupBy(F.shiftright("place", 6).alias("part")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(size // 64, np.int64)
    table[parts["part"].to_numpy()] = parts["bits"].to_numpy()
    return table.view(np.uint8)


def frequent_phrases(
    docs: DataFrame, min_count: int = MIN_COUNT, sample_share: float = SAMPLE_SHARE
) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to LONGEST words that occurs ``min_count`` times in its language, and all words of each.

    The first table is ``lang, words, phrase, n``, the second ``lang, n_words``.
    """
    # A lower bar would leave fewer phrases for later passes, but have far more counted in vain.
    usual = max(1, round(min_count * sample_share))
    sampled = count_phrases(docs.sample(sample_share, seed=11))
    bits = phrase_bits(sampled.where((F.col("n") >= usual) & (F.col("words") < LONGEST)))

    likely = likely_phrases(docs, min_count, bits)
    counted = cut_lineage(count_phrases(docs, bits, likely=likely).where((F.col("n") >= min_count) | (F.col("words") == 1)), "phrases")
    frequent = counted.where(F.col("n") >= min_count)
    # Frequent phrases whose bit is not set were not proposed: longer ones that hold them are not counted yet.
    grown = bits | phrase_bits(frequent.where(F.col("words") < LONGEST))
    if (grown != bits).any():
        missed = count_phrases(docs, grown, bits).where(F.col("n") >= min_count)
        frequent = frequent.unionAll(cut_lineage(missed, "missed-phrases"))

    def parted(df: DataFrame) -> DataFrame:
        phrase = F.substring_index("key", "\t", -1)
        lang = F.substring("key", F.lit(1), F.char_length("key") - F.char_length(phrase) - 1)
        return df.select(lang.alias("lang"), "words", phrase.alias("phrase"), "n")

    totals = parted(counted.where("words = 1")).groupBy("lang").agg(F.sum("n").alias("n_words"))
    return parted(frequent), totals


def _first_words(n: Column | str) -> Column:
    return F.array_join(F.slice("w", 1, n), " ")


def score_phrases(frequent: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the frequent phrases of two words and more.

    A phrase is cut where that gives the lowest score ``floor(2000000 * a / (l + r))``, where ``a``
    counts the phrase and ``l`` and ``r`` its two parts; of equal cuts the first one holds.
    """
    phrases = frequent.where("words > 1").withColumn("w", F.split("phrase", " ", -1))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", _first_words("k").alias("_left"),
        F.array_join(F.slice("w", F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("_right"),
    )
    parts = broadcast_if_small(frequent.where(F.col("words") < LONGEST).select("lang", "phrase", "n"))
    left = parts.select("lang", F.col("phrase").alias("_left"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("_right"), F.col("n").alias("r"))
    # All parts of a frequent phrase are frequent, so both joins find every one.
    scored = cuts.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).withColumn(
        "score", F.expr("cast(2000000 AS decimal(7, 0)) * cast(a AS decimal(19, 0)) DIV (cast(l AS decimal(19, 0)) + r)")
    )
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def phrases_inside(frequent: DataFrame, percent: int = 80) -> DataFrame:
    """``lang, phrase`` of those that occur mostly within one longer frequent phrase."""
    longer = frequent.where("words > 2").withColumn("w", F.split("phrase", " ", -1)).select(
        "lang", "n",
        F.expr("""explode(flatten(transform(sequence(2, words - 1), size ->
            transform(sequence(1, words - size + 1), start -> array_join(slice(w, start, size), ' ')))))""").alias("phrase"),
    )
    most = longer.groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    big = "cast({} AS decimal(19, 0)) * {}"
    return frequent.join(most, ["lang", "phrase"]).where(
        F.expr(big.format("within", 100)) >= F.expr(big.format("n", percent))
    ).select("lang", "phrase")


def top_phrases(docs: DataFrame, limit: int = 2000, min_count: int = MIN_COUNT, parts: int = 64) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``limit`` strongest collocations of every language.

    Words are parted by blanks and tabs, in lower case for A-Z; phrases do not cross signs or line ends.
    A phrase that occurs mostly within one longer frequent phrase is left out.  ``n`` counts all words
    of the language.  A null language is UNKNOWN_LANGUAGE; null and empty texts have no words.
    """
    frequent, totals = frequent_phrases(docs, min_count)
    scored = score_phrases(frequent).join(phrases_inside(frequent), ["lang", "phrase"], "left_anti")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each part of a language, so that no task sorts all of its phrases.
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    chosen = scored.withColumn("_rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("_rank") <= limit)
    ranked = chosen.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= limit)
    return ranked.join(broadcast_if_small(totals), "lang").select(
        "lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score"
    )
