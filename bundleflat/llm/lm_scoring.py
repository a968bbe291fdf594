"""How likely texts are to a language model of the corpus they come from.

Words are counted over all documents that may be learned from.  A small self-attention model of
subwords (:mod:`bundleflat.llm.attention_model`), trained on all of these documents, spells out every
word in its context; how often a word occurs in the corpus adds to that.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundleflat.llm.attention_model import AttentionModel, Learner, train, windows
from bundleflat.llm.byte_bpe import RANKS_FILE, SPLIT_PATTERN, read_ranks
from bundleflat.session import cut_lineage

# The network starts from a passage of each of so many documents at most, and from so many subwords in all.
SAMPLE_DOCUMENTS, SAMPLE_SUBWORDS = 4_000, 2_000_000
# Then it learns from every document: about so many by one copy of it, so many windows at a time, at this rate.
DOCUMENTS_A_COPY, BATCH, RATE = 4_096, 64, 0.002
# The most common words, of at most so many bytes, are known to every task; counts of others are joined.
COMMON_WORDS, COMMON_BYTES = 200_000, 64
# The part of a word's probability that comes from its count in the corpus.
COUNTED_SHARE = 0.2
WORDS_AT_ONCE = 1 << 17
DISTINCT_AT_ONCE = 1 << 19

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text``, with A-Z in lower case, parted by ASCII white space."""
    return (text or "").encode().translate(_LOWER).split()


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts.  Tasks add up what they can hold before anything is shuffled."""

    def batch(counts: Counter) -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for texts in batches:
            for text in texts.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > DISTINCT_AT_ONCE:
                    yield batch(counts)
                    counts = Counter()
        yield batch(counts)

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Subwords:
    """Words to ids of a public byte-level vocabulary, each word with the blank before it."""

    def __init__(self, folder: str | None = None) -> None:
        self.ranks = read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE))
        self._ready()

    def _ready(self) -> None:
        self.size = max(self.ranks.values()) + 1
        encoding = tiktoken.Encoding("subwords", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self._encode = encoding.encode_ordinary

    def __getstate__(self) -> dict[bytes, int]:
        return self.ranks

    def __setstate__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self._ready()

    def of(self, word: bytes) -> list[int]:
        return self._encode(" " + word.decode("utf-8", "replace"))


def count_subwords(counts: DataFrame, subwords: Subwords) -> np.ndarray:
    """How often each subword id occurs in the words of ``counts``, with room for the end and the start of texts."""
    shared = counts.sparkSession.sparkContext.broadcast(subwords)  # a vocabulary, a few MB

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shared.value.size, np.int64)
        for batch in batches:
            found = [shared.value.of(word.encode()) for word in batch.column(0).to_pylist()]
            times = np.repeat(batch.column(1).to_numpy(), list(map(len, found)))
            np.add.at(total, np.array([k for ids in found for k in ids], np.int64), times)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    # At most one row for each id of the vocabulary.
    rows = counts.select("word", "n").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(subwords.size + 2)
    total[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return total


def sample_passages(docs: DataFrame, subwords: Subwords, limit: int = SAMPLE_DOCUMENTS) -> list[np.ndarray]:
    """Subword ids of a passage from each of at most ``limit`` documents, drawn by a hash of their ids."""
    drawn = F.xxhash64("doc_id")
    n, last = docs.select(drawn.alias("h")).orderBy("h").limit(limit).agg(F.count(F.lit(1)), F.max("h")).first()
    if not n:
        return []
    passage = SAMPLE_SUBWORDS // n
    shared = docs.sparkSession.sparkContext.broadcast(subwords)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for place, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                at = place % max(1, len(words) - passage + 1)
                ids = [k for word in words[at : at + passage] for k in shared.value.of(word[:COMMON_BYTES])]
                out.append(np.array(ids[:passage], np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["h", "ids"])

    found = docs.where(drawn <= last).select(drawn.alias("h"), "text").mapInArrow(passages, "h bigint, ids binary")
    rows = sorted(found.limit(limit).collect())
    return [np.frombuffer(bytes(row.ids), np.int32) for row in rows]


def common_words(counts: DataFrame) -> dict[bytes, int]:
    """The counts of at most COMMON_WORDS words: all that occur at least so often.

    How often follows from the number of words in each size of count, in steps of a tenth, so only
    the chosen words reach the driver.
    """
    short = counts.where(F.octet_length("word") <= COMMON_BYTES).withColumn("size", F.floor(F.log(1.1, "n")))
    sizes = sorted(short.groupBy("size").count().collect(), reverse=True)  # some hundred rows
    fit = np.cumsum([row["count"] for row in sizes]) <= COMMON_WORDS
    if not fit.any():
        return {}
    return {row.word.encode(): row.n for row in short.where(F.col("size") >= sizes[fit.sum() - 1]["size"]).collect()}


class _Lexicon(dict):
    """Numbers words as they are looked up, and keeps their subwords and corpus counts in arrays."""

    def __init__(self, subwords: Subwords, common: dict[bytes, int]) -> None:
        super().__init__()
        self.subwords, self.common = subwords, common
        self.ids, self.first, self.counts, self.names = array("i"), array("q", [0]), array("q"), []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.ids.extend(self.subwords.of(word))
        self.first.append(len(self.ids))
        self.counts.append(self.common.get(word, 0))
        self.names.append(word)
        return number

    def spell(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The subword ids of a row of words, and how many each word has."""
        first = np.array(self.first)
        sizes = first[numbers + 1] - first[numbers]
        before = np.cumsum(sizes) - sizes
        return np.array(self.ids)[np.repeat(first[numbers] - before, sizes) + np.arange(sizes.sum())], sizes


def learn_from_all(docs: DataFrame, n_docs: int, model: AttentionModel, subwords: Subwords) -> AttentionModel:
    """``model`` after it has learned from the whole text of each of the ``n_docs`` documents.

    Copies of it learn from a share of the documents each.  The mean of their weights, by how much
    each has seen, is the result.  Which documents share a copy follows from their ids and texts alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, subwords))
    copies = 1 + n_docs // DOCUMENTS_A_COPY

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, subwords = shared.value
        own = AttentionModel(start.inputs, start.classes, start.shares, {name: w.copy() for name, w in start.weights.items()})
        learner, lexicon, rng = Learner(own), _Lexicon(subwords, {}), np.random.default_rng(3)
        texts, size, n_seen = [], 0, 0

        def use() -> int:
            """Learn from the waiting texts, their windows in random order; returns how many these are."""
            lengths = np.array(list(map(len, texts)))
            numbers = np.fromiter(map(lexicon.__getitem__, chain.from_iterable(texts)), np.int64, lengths.sum())
            ids, sizes = lexicon.spell(numbers)
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(lengths)]
            seen, following = windows(np.split(ids, ends[:-1]), own.start, own.end)
            order = rng.permutation(len(seen))
            for at in range(0, len(order), BATCH):
                learner.learn(seen[order[at : at + BATCH]], following[order[at : at + BATCH]], RATE)
            return len(seen)

        for batch in batches:
            for text in batch.column(0):
                texts.append(words_of(text.as_py()))
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE:
                    n_seen += use()
                    texts, size = [], 0
                    if len(lexicon) > DISTINCT_AT_ONCE:
                        lexicon = _Lexicon(subwords, {})
        if texts:
            n_seen += use()
        if n_seen:
            # The last value is one, so that its sum is what all copies have seen.
            values = np.concatenate([*(w.reshape(-1) for w in own.weights.values()), [1]]).astype(float) * n_seen
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    order = F.xxhash64("doc_id", "text")
    dealt = docs.select("text", order.alias("h")).repartition(copies, "h").sortWithinPartitions("h").select("text")
    # One row for each weight, whatever the number of documents.
    sums = dealt.mapInArrow(learn, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    if not len(sums):
        return model
    total = np.empty(len(sums))
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    mean, weights, at = (total[:-1] / total[-1]).astype(np.float32), {}, 0
    for name, w in model.weights.items():
        weights[name] = mean[at : at + w.size].reshape(w.shape)
        at += w.size
    return AttentionModel(model.inputs, model.classes, model.shares, weights)


def _score_texts(texts: list[list[bytes]], model: AttentionModel, lexicon: _Lexicon, ends: int, total: int) -> Iterator[tuple]:
    """For each text its score, the common words' part of the base score and their number, and its other words."""
    lengths = np.array(list(map(len, texts)))
    numbers = np.fromiter(map(lexicon.__getitem__, chain.from_iterable(texts)), np.int64, lengths.sum())
    ids, sizes = lexicon.spell(numbers)
    word_ends = np.cumsum(lengths)
    subword_ends = np.concatenate([[0], np.cumsum(sizes)])[word_ends]
    spelled = model.log_probabilities(np.split(ids, subword_ends[:-1])).astype(float)
    # The end of a text is one more word after its own.
    sizes, counts = np.insert(sizes, word_ends, 1), np.insert(np.array(lexicon.counts, np.int64)[numbers], word_ends, ends)
    by_word = np.add.reduceat(spelled, np.cumsum(sizes) - sizes)
    mixed = np.log10((1 - COUNTED_SHARE) * np.exp(by_word) + COUNTED_SHARE * counts / max(1, total))
    # Far below what a plain number can hold, the logarithm itself is still exact.
    mixed = np.where(np.isfinite(mixed), mixed, by_word / np.log(10) + np.log10(1 - COUNTED_SHARE))
    starts = np.concatenate([[0], (word_ends + np.arange(1, len(texts) + 1))[:-1]])
    score, base = np.add.reduceat(mixed, starts), np.add.reduceat(np.log10(counts + 1), starts)
    known = np.add.reduceat((counts > 0).astype(np.int64), starts)
    for k, own in enumerate(np.split(numbers, word_ends[:-1])):
        others = own[np.array(lexicon.counts, np.int64)[own] == 0] if known[k] <= len(own) else ()
        yield float(score[k]), float(base[k]), int(known[k]), [lexicon.names[i] for i in others]


SCORED = "_id bigint, doc_id {}, held_out boolean, n_tokens bigint, score double, base double, known bigint, others array<string>"


def score_documents(docs: DataFrame, held_out: Column, folder: str | None = None) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every document.

    Nothing is learned from rows where ``held_out`` is true.  Tokens are the text's words and one end;
    ``n_known`` of them occur among the ``train_tokens`` learned from.  ``base_score`` is the decimal
    logarithm of the text's probability by smoothed word counts alone, ``score`` that of the model.
    Null and empty texts consist of their end; a null ``held_out`` counts as false.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(held_out, F.lit(False))
    learned = docs.where(~held_out)
    counts = cut_lineage(count_words(learned), "word-counts")
    n_texts = learned.count()
    distinct, total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    distinct, total = distinct + (n_texts > 0), total + n_texts

    subwords = Subwords(folder)
    subword_counts = count_subwords(counts, subwords)
    subword_counts[-2] = n_texts
    model = learn_from_all(learned, n_texts, train(sample_passages(learned, subwords), subword_counts), subwords)
    common = common_words(counts)
    shared = spark.sparkContext.broadcast((model, subwords, common, n_texts, total))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, subwords, common, ends, total = shared.value
        lexicon = _Lexicon(subwords, common)
        for batch in batches:
            waiting, size, first = [], 0, 0
            for row, text in enumerate(batch.column(3)):
                waiting.append(words_of(text.as_py()))
                size += len(waiting[-1])
                if size < WORDS_AT_ONCE and row + 1 < batch.num_rows:
                    continue
                scores, bases, known, others = zip(*_score_texts(waiting, model, lexicon, ends, total))
                own = batch.slice(first, len(waiting))
                ends_of_others = np.cumsum([0, *map(len, others)]).astype(np.int32)
                names = pa.array([name for names in others for name in names], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*own.columns[:3], pa.array([len(words) + 1 for words in waiting], pa.int64()), pa.array(scores), pa.array(bases),
                     pa.array(known, pa.int64()), pa.ListArray.from_arrays(ends_of_others, names)],
                    ["_id", "doc_id", "held_out", "n_tokens", "score", "base", "known", "others"],
                )
                waiting, size, first = [], 0, row + 1
                if len(lexicon) > DISTINCT_AT_ONCE:
                    lexicon = _Lexicon(subwords, common)

    rows = docs.select(F.monotonically_increasing_id().alias("_id"), "doc_id", held_out.alias("held_out"), "text")
    scored = cut_lineage(rows.mapInArrow(score, SCORED.format(docs.schema["doc_id"].dataType.simpleString())), "scored-documents")
    # Less common words find their counts in a join; there are many of them, but none fills a task.
    others = (
        scored.select("_id", F.explode("others").alias("word"))
        .join(counts, "word")
        .groupBy("_id")
        .agg(F.sum(F.log10(F.col("n") + 1)).alias("_base"), F.count(F.lit(1)).alias("_known"))
    )
    usual = float(np.log10(total + distinct + 1))
    return scored.drop("others").join(others, "_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("_base", F.lit(0.0)) - F.col("n_tokens") * usual).alias("base_score"), "score",
    )
