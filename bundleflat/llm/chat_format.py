"""Training sequences from conversations, with shared first turns stored once.

Conversations are sorted by their turns, so that those with the same beginning follow each other
like the leaves of a prefix tree walked depth first.  Each turn is written when the walk first
reaches it, with position ids that go on from its parent and the intervals of its ancestors'
tokens, the only earlier tokens it may attend to.

The template is ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed.  The
two marks are tokens of their own.  Where a text holds ``<|``, a backslash goes between the two
signs, which reading takes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleflat.llm.byte_bpe import ByteBPE, load_tokenizer

# A sequence is closed before it passes this many tokens; the turns that lead to the next
# conversation are then repeated in the next sequence.  One longer conversation stays whole.
SEQUENCE_TOKENS = 8_192
START, END = "<|im_start|>", "<|im_end|>"

INTERVALS = "array<struct<start: int, end: int>>"
SEQUENCES = f"""
    token_ids array<int>, position_ids array<int>, loss {INTERVALS},
    segments array<struct<start: int, end: int, attends: {INTERVALS}>>,
    conversations array<struct<conv_id: string, segment: int>>
"""


def escape(text: str) -> str:
    """``text`` with one more backslash between every ``<`` and ``|`` that only backslashes part."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """As for a text, with line feeds written out, since one ends the role."""
    return escape(role).replace("\n", "<|n|>")


def unescape_role(role: str) -> str:
    return unescape(role.replace("<|n|>", "\n"))


class _Sequence:
    """One sequence while turns are added to it."""

    def __init__(self) -> None:
        self.ids: list[np.ndarray] = []
        self.positions: list[np.ndarray] = []
        self.length = 0
        self.loss: list[tuple[int, int]] = []
        self.segments: list[tuple[int, int, list[tuple[int, int]]]] = []
        self.conversations: list[tuple[int, int]] = []

    def add(self, head: np.ndarray, text: np.ndarray, tail: np.ndarray, learn: bool, parent: int) -> int:
        """Add a turn below segment ``parent`` (-1: a first turn); gives its own number."""
        ids = np.concatenate([head, text, tail])
        attends, position = [], 0
        if parent >= 0:
            start, end, attends = self.segments[parent]
            attends = attends[:-1] + [(attends[-1][0], end)] if attends and attends[-1][1] == start else attends + [(start, end)]
            position = sum(b - a for a, b in attends)
        start, end = self.length, self.length + len(ids)
        self.ids.append(ids)
        self.positions.append(np.arange(position, position + len(ids)))
        if learn and len(text):
            self.loss.append((start + len(head), end - len(tail)))
        self.segments.append((start, end, attends))
        self.length = end
        return len(self.segments) - 1

    def row(self) -> tuple:
        join = lambda parts: np.concatenate(parts).astype(np.int32) if parts else np.empty(0, np.int32)
        pairs = lambda found: [{"start": a, "end": b} for a, b in found]
        return (
            join(self.ids), join(self.positions), pairs(self.loss),
            [{"start": a, "end": b, "attends": pairs(c)} for a, b, c in self.segments],
            [{"conv_id": c, "segment": s} for c, s in self.conversations],
        )


def pack_conversations(turns: DataFrame, folder: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences (see SEQUENCES) from rows of ``conv_id, turn, role, text``.

    A null role or text is written as an empty one.  Turns of equal number follow the order of
    role and text, and repeated rows stay repeated turns.  Only assistant texts are learned.
    """
    shared = turns.sparkSession.sparkContext.broadcast(load_tokenizer(folder))
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t.role, t.text))
    walk = whole.withColumn("path", path)
    # The id comes last, so that many copies of one conversation need not share a task.
    walk = walk.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe: ByteBPE = shared.value
        start, end = (np.array([bpe.first_free + k], "<u4") for k in (1, 2))
        tail = np.concatenate([end, bpe.encode("\n")])
        columns = ["token_ids", "position_ids", "loss", "segments", "conversations"]
        sequence, above = _Sequence(), []  # the last conversation's turns, as (role, text, segment)
        for batch in batches:
            done = []
            for conv_id, said in zip(batch["conv_id"], batch["turns"]):
                said = [(t["role"], t["text"]) for t in said]
                common = 0
                while common < min(len(said), len(above)) and above[common][:2] == said[common]:
                    common += 1
                made = [
                    (np.concatenate([start, bpe.encode(escape_role(role) + "\n")]), bpe.encode(escape(text)))
                    for role, text in said[common:]
                ]
                new = sum(len(h) + len(t) + len(tail) for h, t in made)
                if sequence.conversations and (
                    sequence.length + new > sequence_tokens or len(sequence.conversations) >= sequence_tokens
                ):
                    done.append(sequence.row())
                    sequence, above = _Sequence(), above[:common]
                    for k, (role, text, _) in enumerate(above):
                        head = np.concatenate([start, bpe.encode(escape_role(role) + "\n")])
                        above[k] = (role, text, sequence.add(head, bpe.encode(escape(text)), tail, role == "assistant", k - 1))
                above = above[:common]
                for (role, text), (head, ids) in zip(said[common:], made):
                    parent = above[-1][2] if above else -1
                    above.append((role, text, sequence.add(head, ids, tail, role == "assistant", parent)))
                sequence.conversations.append((conv_id, above[-1][2]))
            if done:
                yield pd.DataFrame(done, columns=columns)
        if sequence.conversations:
            yield pd.DataFrame([sequence.row()], columns=columns)

    return walk.select(F.col("conv_id").cast("string"), "turns").mapInPandas(pack, SEQUENCES)


def read_conversations(sequences: DataFrame, folder: str | None = None) -> DataFrame:
    """Every conversation as its sequence holds it: what its last turn may attend to, and that turn.

    ``n_turns``, digests of all turns and of the learned texts, and the length of the learned and
    of the formatted text in characters.
    """
    shared = sequences.sparkSession.sparkContext.broadcast(load_tokenizer(folder))
    turn = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe: ByteBPE = shared.value
        marks = {bpe.first_free + 1: START.encode(), bpe.first_free + 2: END.encode()}

        def text_of(ids: np.ndarray) -> str:
            parts, last = [], 0
            for at in np.flatnonzero(ids > bpe.first_free):
                parts += [bpe.decode(ids[last:at].tolist()), marks[int(ids[at])]]
                last = at + 1
            return b"".join([*parts, bpe.decode(ids[last:].tolist())]).decode()

        for batch in batches:
            rows = []
            for ids, loss, segments, conversations in zip(batch.token_ids, batch.loss, batch.segments, batch.conversations):
                learned = np.zeros(len(ids) + 1, np.int8)
                for part in loss:
                    learned[part["start"] : part["end"]] = 1
                for conversation in conversations:
                    last = segments[conversation["segment"]]
                    at = np.concatenate([np.arange(p["start"], p["end"]) for p in [*last["attends"], last]])
                    own = ids[at]
                    text = text_of(own)
                    turns = [(unescape_role(r), unescape(t)) for r, t in turn.findall(text)]
                    edges = np.flatnonzero(np.diff(np.r_[0, learned[at], 0])).reshape(-1, 2)
                    answer = "".join(unescape(text_of(own[a:b])) for a, b in edges)
                    rows.append(
                        (
                            conversation["conv_id"], len(turns),
                            hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                            len(answer), hashlib.sha256(answer.encode()).hexdigest(), len(text),
                        )
                    )
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    found = sequences.select("token_ids", "loss", "segments", "conversations").mapInPandas(
        read, "conv_id string, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    return found.withColumn("conv_id", F.col("conv_id").cast("bigint"))
