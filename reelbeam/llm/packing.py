"""Token sequences packed from whole documents with next to no padding."""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Context sizes, longest first. Sequences of the shorter ones are always full.
TIERS = (1024, 512, 256, 128, 64, 32, 16)
#: Tokens that a task holds before it packs them.
BUFFER_TOKENS = 4_000_000
#: Documents packed together; short texts take more memory for their columns than for their tokens.
BUFFER_DOCUMENTS = 200_000
#: Sequences of a training step.
STEP_SEQUENCES = 64


def load_encoder(ranks_file: str):
    """A function from text to token ids, for a file of byte-level BPE ranks (base64 token, rank)."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    return lambda text: encoding.encode(text, allowed_special="all")


class _OpenItems:
    """Items waiting for a place, by how many tokens they have left."""

    def __init__(self, longest: int):
        self.items: list[list[tuple[int, int]]] = [[] for _ in range(longest + 1)]
        self.present = np.zeros(longest + 1, dtype=bool)

    def add(self, item: int, start: int, length: int) -> None:
        self.items[length].append((item, start))
        self.present[length] = True

    def take(self, length: int) -> tuple[int, int, int]:
        item, start = self.items[length].pop()
        self.present[length] = bool(self.items[length])
        return item, start, length

    def longest(self, room: int) -> int:
        """The longest length present that fits ``room``; 0 if none does."""
        return room - int(np.argmax(self.present[room::-1])) if self.present[: room + 1].any() else 0


def pack_lengths(lengths: Sequence[int], tiers: Sequence[int] = TIERS) -> list[list[tuple[int, int, int]]]:
    """Sequences of (item, start, length) that hold every token of items of these lengths.

    An item longer than the longest tier fills sequences of its own. The rest of it and the
    shorter items go to the shortest tier that holds them whole. Each item of the longest
    tier gets a sequence, whose gap takes the longest items of the shorter tiers that fit;
    the last gap, shorter than any item, takes the beginning of the shortest. The other tiers
    are packed from their own items: the longest stay whole, the shortest are cut to fill the
    gaps. What can't fill a sequence of its tier goes on to the shorter ones, which leaves
    fewer tokens than the shortest tier.
    """
    longest, sequences, waiting = tiers[0], [], _OpenItems(tiers[0])
    shorter = [*tiers[1:], 0]

    def cut(item: int, start: int, length: int, tier: int) -> None:
        """Full sequences of ``tier`` from one item; the rest of it waits."""
        rest = length % tier
        sequences.extend([(item, at, tier)] for at in range(start, start + length - rest, tier))
        if rest:
            waiting.add(item, start + length - rest, rest)

    for item, length in enumerate(lengths):
        cut(item, 0, length, longest)
    left = int(sum(length % longest for length in lengths))
    while left >= longest and waiting.longest(longest) > shorter[0]:
        sequence, room = [], longest
        while fits := waiting.longest(room):
            sequence.append(waiting.take(fits))
            room -= fits
        if room:
            item, start, length = waiting.take(int(np.argmax(waiting.present)))
            sequence.append((item, start, room))
            waiting.add(item, start + room, length - room)
        sequences.append(sequence)
        left -= longest
    for tier, below in zip(tiers, shorter, strict=True):
        own = deque((item, start, length) for length in range(tier, below, -1) for item, start in waiting.items[length])
        left = sum(length for _, _, length in own)
        while left >= tier:
            sequence = [own.popleft()]
            room = tier - sequence[0][2]
            while room:
                item, start, length = own.pop()
                sequence.append((item, start, min(length, room)))
                if length > room:
                    own.append((item, start + room, length - room))
                room -= sequence[-1][2]
            sequences.append(sequence)
            left -= tier
        if below:
            for piece in own:
                cut(*piece, below)
        elif own:
            sequences.append([*own])
    return sequences


def balanced_steps(
    sequences: list[list[tuple[int, int, int]]], size: int = STEP_SEQUENCES, tiers: Sequence[int] = TIERS
) -> np.ndarray:
    """The training step of each sequence, so that steps of a tier have alike attention costs.

    All sequences of a step are of one tier. A sequence costs the squares of its pieces'
    lengths. Sorted by cost, a tier's sequences are dealt to its steps forwards and backwards
    in turn.
    """
    pieces = [[length for _, _, length in sequence] for sequence in sequences]
    costs = np.array([sum(n * n for n in own) for own in pieces], dtype=np.int64)
    tier = np.searchsorted(sorted(tiers), [sum(own) for own in pieces])
    out, first = np.empty(len(sequences), dtype=np.int64), 0
    for k in reversed(range(len(tiers))):
        own = np.flatnonzero(tier == k)
        steps = -(-len(own) // size)
        turn, place = np.divmod(np.arange(len(own)), max(steps, 1))
        out[own[np.argsort(-costs[own], kind="stable")]] = first + np.where(turn % 2, steps - 1 - place, place)
        first += steps
    return out


def _packer(ranks_file: str, end_id: int, tiers: Sequence[int], schema: pa.Schema):
    def packed(kept: list[dict], tokens: list[np.ndarray], first: int, first_step: int):
        sequences = pack_lengths([len(t) for t in tokens], tiers)
        steps = balanced_steps(sequences, tiers=tiers)
        columns: dict[str, list] = {name: [] for name in schema.names}
        for k, sequence in enumerate(sequences):
            offset = 0
            for item, start, length in sequence:
                row = {
                    "start": start, "length": length, "doc_tokens": len(tokens[item]), "sequence_id": first + k,
                    "offset": offset, "step": first_step + int(steps[k]), "ids": tokens[item][start : start + length].tobytes(),
                }
                for name, value in (kept[item] | row).items():
                    columns[name].append(value)
                offset += length
        for batch in pa.Table.from_pydict(columns, schema=schema).to_batches(max_chunksize=4096):
            yield batch
        return first + len(sequences), first_step + int(steps.max(initial=-1)) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(ranks_file)
        sequence = step = TaskContext.get().partitionId() << 33
        kept, tokens, held = [], [], 0
        for batch in batches:
            others = batch.drop_columns(["_text"])
            for k, text in enumerate(batch.column("_text")):
                ids = np.array([*encode(text.as_py()), end_id], dtype="<u4")
                kept.append({name: others.column(name)[k].as_py() for name in others.schema.names})
                tokens.append(ids)
                held += len(ids)
                if held >= BUFFER_TOKENS or len(tokens) >= BUFFER_DOCUMENTS:
                    sequence, step = yield from packed(kept, tokens, sequence, step)
                    kept, tokens, held = [], [], 0
        if tokens:
            yield from packed(kept, tokens, sequence, step)

    return run


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    text_col: str = "text",
    carry: Sequence[str] = ("doc_id",),
    end_id: int = 0,
    tiers: Sequence[int] = TIERS,
) -> DataFrame:
    """All documents as pieces of token sequences, each full at one of the tiers' lengths.

    Returns one row per piece: the columns in ``carry``, ``start`` (the document's tokens
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence),
    ``step`` and ``ids`` (little-endian unsigned 32-bit). ``end_id`` follows every document;
    null and empty texts consist of it alone. Every row is packed, repeated ones too.

    Documents go to the shortest tier that holds them, and only gaps of the longest sequences
    take documents of shorter tiers. Tasks pack what they read, a few million tokens or some
    hundred thousand documents at a time, so nothing is shuffled and memory is bounded. Only the last sequence of each such portion can be unfilled, by fewer
    tokens than the shortest tier has. Tiers are powers of two, in falling order.
    ``ranks_file`` is read by every task and must lie on every machine.
    """
    rows = docs.select(*carry, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    added = "start long, length long, doc_tokens long, sequence_id long, offset long, step long, ids binary"
    schema = T.StructType(rows.drop("_text").schema.fields + T.StructType.fromDDL(added).fields)
    return rows.mapInArrow(_packer(ranks_file, end_id, tiers, to_arrow_schema(schema)), schema)
