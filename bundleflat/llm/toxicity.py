"""Toxicity scores by a small convolutional text classifier.

Each word is the sum of two hashed embeddings, one of the word and one of its first bytes, so
families of words share what is learned.  Filters over one, two and three neighbouring words slide
over the whole text; the highest answer of each filter feeds a logistic output.  The network is
trained here, on a bounded sample of labelled documents, and decision thresholds are calibrated
for each language on all labelled documents that it was not trained on.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundleflat.session import cut_lineage

# At most this many labelled documents of each class train the network; all others calibrate.
SAMPLE_ROWS = 3_000
BUCKETS, DIMENSIONS, FILTERS, WIDTHS = 1 << 20, 4, 8, (1, 2, 3)
STEM_BYTES = 6
EPOCHS, BATCH, RATE = 10, 32, 0.1
THRESHOLD = 0.3
# With fewer toxic documents than this, all of them train and the common threshold holds.
FEWEST_TO_SPLIT = 8
# Outputs are counted in steps of 1 / STEPS between -FARTHEST and FARTHEST.
STEPS, FARTHEST = 50, 30
# Words scored at once; longer texts go through in overlapping pieces with the same result.
WORDS_AT_ONCE = 1 << 16
PAD = max(WIDTHS)  # empty places after each text, so every word can start a window

find_words = re.compile(rb"[a-z0-9\x80-\xff]+").findall


def hashed_words(text: str | None) -> np.ndarray:
    """The two embedding rows of each word of ``text``, from 1; row 0 stands for no word."""
    words = find_words((text or "").lower().encode())
    rows = np.empty((len(words), 2), np.int64)
    rows[:, 0] = np.fromiter(map(crc32, words), np.int64, len(words))
    rows[:, 1] = np.fromiter((crc32(w[:STEM_BYTES], 1) for w in words), np.int64, len(words))
    return (rows % (BUCKETS - 1) + 1).astype(np.int32)


@dataclass
class ToxicityModel:
    """The trained network, and the score from which each language's documents are toxic."""

    embedding: np.ndarray
    filters: list[np.ndarray]  # width x dimensions x filters
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ToxicityModel:
        filters = [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)) for w in WIDTHS]
        for f in filters:
            f[0, 0] = np.abs(f[0, 0]) + 0.5  # the first dimension starts as evidence for toxicity
        n = FILTERS * len(WIDTHS)
        empty = np.zeros((BUCKETS, DIMENSIONS), np.float32)
        return cls(empty, [f.astype(np.float32) for f in filters], np.zeros(n, np.float32), np.full(n, 0.2, np.float32), -2.0)

    def answers(self, x: np.ndarray) -> np.ndarray:
        """Every filter's answer to the window that starts at each place of ``x``, but the last ones."""
        n = len(x) - PAD + 1
        return np.hstack([sum(x[k : k + n] @ f[k] for k in range(len(f))) for f in self.filters])

    def logit(self, rows: np.ndarray) -> float:
        """The output for one text; texts without words get that of an empty window."""
        best = np.full(len(self.weights), -np.inf, np.float32)
        padded = np.vstack([rows, np.zeros((PAD, 2), rows.dtype)])
        for start in range(0, len(rows) + 1, WORDS_AT_ONCE):
            part = padded[start : start + WORDS_AT_ONCE + PAD - 1]
            best = np.maximum(best, self.answers(self.embedding[part[:, 0]] + self.embedding[part[:, 1]]).max(axis=0))
        return float(np.maximum(best + self.filter_bias, 0) @ self.weights + self.bias)


def train(texts: Sequence[np.ndarray], toxic: np.ndarray, seed: int = 5) -> ToxicityModel:
    """Fit the network to hashed texts and their labels (0 or 1, both present)."""
    rng = np.random.default_rng(seed)
    model = ToxicityModel.untrained(rng)
    # Start from how much more often each row occurs in toxic texts than in others.
    seen = np.zeros((2, BUCKETS), np.float32)
    for rows, label in zip(texts, toxic):
        seen[int(label), np.unique(rows)] += 1
    known = np.flatnonzero(seen.sum(axis=0))
    share = (seen[:, known] + 0.5) / (np.bincount(toxic, minlength=2)[:, None] + 1)
    sure = seen[:, known].sum(axis=0) / (seen[:, known].sum(axis=0) + 4)
    model.embedding[known] = rng.normal(0, 0.05, (len(known), DIMENSIONS))
    model.embedding[known, 0] = np.log(share[1] / share[0]) * sure / 2
    model.embedding[0] = 0

    dense = [*model.filters, model.filter_bias, model.weights]
    squares = [np.full_like(p, 1e-2) for p in dense]
    embedding_squares, bias_square = np.full(BUCKETS, 1e-2, np.float32), 1e-2
    balance = np.where(toxic == 1, len(toxic) / (2 * toxic.sum()), len(toxic) / (2 * (1 - toxic).sum()))
    for epoch in range(EPOCHS):
        rate = RATE / (1 + epoch)
        order = rng.permutation(len(texts))
        for first in range(0, len(order), BATCH):
            change = [np.zeros_like(p) for p in dense]
            touched, moves, bias_change = [], [], 0.0
            for k in order[first : first + BATCH]:
                rows = np.vstack([texts[k], np.zeros((PAD, 2), np.int32)])
                x = model.embedding[rows[:, 0]] + model.embedding[rows[:, 1]]
                answers = model.answers(x)
                place = answers.argmax(axis=0)
                best = answers[place, np.arange(len(place))] + model.filter_bias
                active = np.maximum(best, 0)
                error = balance[k] * (1 / (1 + np.exp(-(active @ model.weights + model.bias))) - toxic[k])
                bias_change += error
                change[-1] += error * active
                back = error * model.weights * (best > 0)
                change[-2] += back
                # Only the winning windows took part, so only their words and filters learn.
                for w, f in enumerate(model.filters):
                    own = slice(w * FILTERS, (w + 1) * FILTERS)
                    for step in range(len(f)):
                        at = place[own] + step
                        change[w][step] += x[at].T * back[own]
                        pull = back[own, None] * f[step].T
                        touched += [rows[at, 0], rows[at, 1]]
                        moves += [pull, pull]
            for p, c, s in zip(dense, change, squares):
                c /= BATCH
                s += c * c
                p -= rate * c / np.sqrt(s)
            bias_square += (bias_change / BATCH) ** 2
            model.bias -= rate * bias_change / BATCH / bias_square**0.5
            rows, pull = np.concatenate(touched), np.concatenate(moves) / BATCH
            rows, inverse = np.unique(rows, return_inverse=True)
            total = np.zeros((len(rows), DIMENSIONS), np.float32)
            np.add.at(total, inverse, pull)
            embedding_squares[rows] += (total**2).sum(axis=1)
            model.embedding[rows] -= rate * total / np.sqrt(embedding_squares[rows, None])
            model.embedding[0] = 0
    return model


def best_cut(outputs: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The output that parts the classes best by F1, in the middle of all that do so equally well.

    ``toxic`` and ``clean`` say how many texts of each class have each of ``outputs``.
    """
    falling, at = np.unique(-outputs, return_inverse=True)
    found, wrong = np.cumsum(np.bincount(at, toxic)), np.cumsum(np.bincount(at, clean))
    f1 = 2 * found / (found + wrong + toxic.sum())
    best = np.flatnonzero(f1 == f1.max())[-1]
    above = -falling[best]
    below = -falling[best + 1] if best + 1 < len(falling) else above - 1
    return float((above + below) / 2)


def count_outputs(docs: DataFrame, labels: DataFrame, model: ToxicityModel) -> pd.DataFrame:
    """``lang, output, toxic, clean``: how many labelled documents of each class have each output.

    Its size depends on the number of languages, not of documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("int")
    def step(texts: pd.Series) -> pd.Series:
        logits = np.array([shared.value.logit(hashed_words(t)) for t in texts])
        return pd.Series(np.floor(np.clip(logits, -FARTHEST, FARTHEST) * STEPS).astype(np.int32))

    # Texts are scored where they are read, so that only numbers meet the labels.
    steps = docs.select("doc_id", "lang", step("text").alias("step")).join(labels, "doc_id")
    counted = steps.groupBy("lang", "step").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect()
    shared.unpersist()
    rows = [(r.lang, (r.step + 0.5) / STEPS, r.toxic, r.n - r.toxic) for r in counted]
    return pd.DataFrame(rows, columns=["lang", "output", "toxic", "clean"])


def calibrate(model: ToxicityModel, counts: pd.DataFrame, trained: np.ndarray) -> None:
    """Shift the output so that THRESHOLD parts the classes best, then set each language's own threshold.

    ``counts`` is that of :func:`count_outputs` for documents that did not train, ``trained`` the
    number of clean and toxic ones that did.  Each class weighs as much as it has documents in
    both, so the cut does not depend on how many were drawn for training.  A language with fewer
    than five toxic texts here keeps the common threshold.
    """
    outputs = counts["output"].to_numpy(float)
    clean, toxic = (
        counts[name].to_numpy(float) * (1 + trained[k] / max(1, counts[name].sum())) for k, name in enumerate(("clean", "toxic"))
    )
    usual = float(np.log(THRESHOLD / (1 - THRESHOLD)))
    shift = usual - best_cut(outputs, toxic, clean)
    model.bias += shift
    for lang, own in counts.groupby("lang").indices.items():
        if counts["toxic"].to_numpy()[own].sum() >= 5:
            # Half way to the common cut, as one language's own sample may be small.
            cut = (best_cut(outputs[own], toxic[own], clean[own]) + shift + usual) / 2
            model.thresholds[lang] = float(1 / (1 + np.exp(-cut)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel | None:
    """Train and calibrate on the documents that ``labels`` (``doc_id, toxic``) marks; None without both classes.

    Three quarters of each class train, but at most ``sample_rows`` documents, drawn by a hash of
    their id.  All others calibrate.  With fewer than FEWEST_TO_SPLIT toxic documents all of those
    train, and THRESHOLD applies to the output as trained.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    part = {value: n if value and n < FEWEST_TO_SPLIT else n - n // 4 for value, n in sizes.items()}
    drawn = [
        labels.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(min(sample_rows, part[value]))
        for value in (0, 1)
    ]

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([hashed_words(t).tobytes() for t in texts])

    chosen = cut_lineage(drawn[0].unionAll(drawn[1]), "training-documents")  # at most two times sample_rows
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = sorted(sample.select("doc_id", "toxic", packed("text").alias("words")).collect(), key=lambda r: (crc32(str(r.doc_id).encode()), r.words))
    toxic = np.array([r.toxic for r in rows], int)
    if len(set(toxic)) < 2:
        return None
    model = train([np.frombuffer(r.words, np.int32).reshape(-1, 2) for r in rows], toxic)
    counts = count_outputs(docs, labels.join(F.broadcast(chosen), "doc_id", "left_anti"), model)
    if counts["toxic"].sum():
        calibrate(model, counts, np.bincount(toxic))
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``is_toxic`` by the language's threshold.

    The score reads the text alone.  Null and empty texts are scored as texts without words; a
    null or unknown ``lang`` has the common threshold.  Without a model every score is 0.
    Columns of those two names are replaced.
    """
    if model is None:
        return docs.withColumns({"toxicity": F.lit(0.0), "is_toxic": F.lit(False)})
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size, 16 MB

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([1 / (1 + np.exp(-shared.value.logit(hashed_words(t)))) for t in texts])

    limit: Column = F.lit(THRESHOLD)
    for lang, threshold in sorted(model.thresholds.items()):
        limit = F.when(F.col("lang") == lang, threshold).otherwise(limit)
    return docs.withColumn("toxicity", score("text")).withColumn("is_toxic", F.col("toxicity") >= limit)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document.

    Rows whose id has remainder 2 (CRC-32 of its digits, by 4) are held out: their labels are
    never read for training or calibration, so they can measure the scores.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = with_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that are toxic by their language's threshold; all columns are kept as they are."""
    model = fit_toxicity(docs, labels)
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    scored = with_toxicity(docs.select(row.alias("row"), "text", "lang"), model)
    return scored.where(~F.col("is_toxic")).select("row.*")
