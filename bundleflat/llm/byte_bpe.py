"""Byte-level BPE encoding and decoding by a vocabulary of ranked byte strings.

A text is cut by the split pattern into pieces.  A piece that is itself in the vocabulary is one
token, found through a minimal perfect hash.  Any other piece starts as single bytes, linked in a
row, and a heap yields the neighbours whose joined bytes have the lowest rank until none is left.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from xxhash import xxh3_64_intdigest

# The vocabulary's own way of cutting text: endings, words, numbers, signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
MASK = (1 << 64) - 1


class RankTable:
    """Ranks of byte strings by a minimal perfect hash: as many slots as strings, one look each."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        n = self.size = len(ranks)
        self.buckets = n // 2 + 1
        grouped: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
        for piece in ranks:
            code = xxh3_64_intdigest(piece)
            grouped[code % self.buckets].append((code, piece))
        # Full buckets first, each with the first shift that sends its strings to free slots.  A
        # bucket of one string then takes any free slot, stored as a negative shift.
        self.shift, self.piece = [0] * self.buckets, [b""] * n
        used = bytearray(n)
        alone = []
        for bucket, members in sorted(grouped.items(), key=lambda item: -len(item[1])):
            if len(members) == 1:
                alone.append((bucket, members[0][1]))
                continue
            shift = 1
            while True:
                slots = [self._slot(code, shift) for code, _ in members]
                if len(set(slots)) == len(slots) and not any(used[s] for s in slots):
                    break
                shift += 1
            self.shift[bucket] = shift
            for slot, (_, piece) in zip(slots, members):
                used[slot], self.piece[slot] = 1, piece
        free = (slot for slot in range(n) if not used[slot])
        for (bucket, piece), slot in zip(alone, free):
            self.shift[bucket], self.piece[slot] = -1 - slot, piece
        self.rank = [ranks[piece] for piece in self.piece]

    def _slot(self, code: int, shift: int) -> int:
        return (((code ^ (shift * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 & MASK) >> 32) % self.size

    def get(self, piece: bytes) -> int | None:
        """The rank of ``piece``, or None where it is not in the vocabulary."""
        code = xxh3_64_intdigest(piece)
        shift = self.shift[code % self.buckets]
        slot = -1 - shift if shift < 0 else self._slot(code, shift)
        return self.rank[slot] if self.piece[slot] == piece else None


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a piece that is not in the vocabulary itself."""
    n = len(piece)
    end = list(range(1, n + 2))  # where the part that begins at each byte ends; 0 once merged away
    before = list(range(-1, n))
    # An offer to merge is one number, ordered by rank, then by place: rank, left byte, end.
    base, get = n + 1, ranks.get
    waiting = [(r * base + k) * base + k + 2 for k in range(n - 1) if (r := get(piece[k : k + 2])) is not None]
    heapq.heapify(waiting)
    while waiting:
        offer, stop = divmod(heapq.heappop(waiting), base)
        left = offer % base
        middle = end[left]
        # Skip offers that an earlier merge has changed on either side.
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[middle], end[left] = 0, stop
        if stop < n:
            before[stop] = left
            if (r := get(piece[left : end[stop]])) is not None:
                heapq.heappush(waiting, (r * base + left) * base + end[stop])
        if left and (r := get(piece[before[left] : stop])) is not None:
            heapq.heappush(waiting, (r * base + before[left]) * base + stop)
    ids, k = [], 0
    while k < n:
        ids.append(ranks[piece[k : end[k]]])
        k = end[k]
    return ids


class ByteBPE:
    """Encodes and decodes texts.  Pieces seen of late are kept, up to ``recent`` of them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, recent: int = 250_000) -> None:
        self.table, self.pattern, self.recent = RankTable(ranks), pattern, recent
        self._ready()

    def _ready(self) -> None:
        self._split = regex.compile(self.pattern).findall
        self._seen = _Recent(self.table, self.recent)
        self._bytes = [b""] * (max(self.table.rank, default=-1) + 1)  # by token id
        for piece, rank in zip(self.table.piece, self.table.rank):
            self._bytes[rank] = piece

    @property
    def first_free(self) -> int:
        """The lowest id above the vocabulary, where special tokens can begin."""
        return len(self._bytes)

    def __getstate__(self) -> tuple:
        return self.table, self.pattern, self.recent

    def __setstate__(self, state: tuple) -> None:
        self.table, self.pattern, self.recent = state
        self._ready()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``, never those of special tokens."""
        self._seen.trim()
        return np.frombuffer(b"".join(map(self._seen.__getitem__, self._split(text))), "<u4")

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids))


class _Recent(dict):
    """Piece to its ids as little-endian 32-bit numbers, worked out when first asked for."""

    def __init__(self, table: RankTable, limit: int) -> None:
        super().__init__()
        self.table, self.limit = table, limit
        self.ranks = dict(zip(table.piece, table.rank))  # for the parts of a piece

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.table.get(data)
        ids = merge_bytes(data, self.ranks) if whole is None else [whole]
        packed = np.array(ids, "<u4").tobytes()
        if len(data) <= 64:  # long ones rarely come again
            self[piece] = packed
        return packed


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a file with one base64 string and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def load_tokenizer(folder: str | None = None) -> ByteBPE:
    """The tokenizer of the ranks in ``folder``, by default the one that TOKENIZER_DIR names."""
    return ByteBPE(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)))


def token_report(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every document.

    The digests are of the ids as little-endian 32-bit numbers and of the bytes they decode to.
    A null text is encoded as an empty one, which has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_tokenizer(folder))  # a vocabulary, a few MB

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def tokens(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = shared.value, []
        for text in texts:
            ids = bpe.encode(text or "")
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(bpe.decode(ids.tolist())).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", tokens("text").alias("t")).select("doc_id", "t.*")


def _few_at_a_time(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that only few texts are held with their tokens."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def encode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids array<int>`` as last column; one of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(load_tokenizer(folder))
    docs = docs.drop("token_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_at_a_time(batches):
            found = [shared.value.encode(text or "") for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate(found).view(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "token_ids"])

    return docs.mapInArrow(encode, StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType()))]))


def encode_and_decode(docs: DataFrame, folder: str | None = None, recent: int = 50_000) -> DataFrame:
    """``docs`` with ``token_ids`` as last column and ``text`` as these decode, both in one step.

    Each task has one tokenizer, which keeps at most ``recent`` pieces.  A null text stays null and
    has no tokens.  A column named ``token_ids`` is replaced.
    """
    bpe = load_tokenizer(folder)
    bpe.recent = recent
    shared = docs.sparkSession.sparkContext.broadcast(bpe)
    docs = docs.drop("token_ids")

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_at_a_time(batches):
            given = batch.column("text").to_pylist()
            found = [shared.value.encode(text or "") for text in given]
            texts = [None if text is None else shared.value.decode(ids.tolist()).decode() for text, ids in zip(given, found)]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate(found).view(np.int32))
            decoded = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            yield pa.RecordBatch.from_arrays([*decoded.columns, ids], [*batch.schema.names, "token_ids"])

    return docs.mapInArrow(both, StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType()))]))


def decode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``docs`` with ``text`` decoded from ``token_ids``; null where those are.

    Bytes that are not UTF-8, which no encoded text has, become U+FFFD.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_tokenizer(folder))
    docs = docs.withColumn("text", F.lit("")) if "text" not in docs.columns else docs

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_at_a_time(batches):
            texts = [
                None if ids is None else shared.value.decode(ids).decode("utf-8", "replace")
                for ids in batch.column("token_ids").to_pylist()
            ]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(decode, docs.schema)
