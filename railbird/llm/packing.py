"""Hierarchical packing of documents into training sequences of several context sizes.

Every document is encoded and cut into whole windows of the longest size; its
rest waits in the tier of the smallest context size that holds it. Tiers are
packed from long to short: each rest opens a window of its tier, whose gap is
filled with the longest waiting rests that fit, mostly from shorter tiers, and
at last with a part cut from one that doesn't. So every window is full. Only a
task's very last tokens don't fill one; they are cut into powers of two.
Each window goes to the group of training steps that has the fewest tokens so
far, so the groups end up with equal work.

Documents are packed where they are read: nothing is shuffled, and a task
holds a bounded number of waiting tokens.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapreplace

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from railbird.llm.bpe import read_vocabulary
from railbird.llm.tables import in_small_batches

# How byte-level vocabularies of this family split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTEXT_SIZES = (256, 512, 1024, 2048)
PIECE_FIELDS = [StructField(name, kind, False) for name, kind in [
    ("start", LongType()), ("doc_tokens", LongType()), ("sequence_id", LongType()), ("offset", LongType()),
    ("sequence_tokens", IntegerType()), ("step_group", IntegerType()), ("token_bytes", BinaryType())]]
PIECES_PER_OUTPUT = 2_000


@lru_cache(maxsize=2)
def encoder(ranks: str, special: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    """The encoder of a rank file: one base64 token and its rank per line."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("packing", pat_str=WORDS, mergeable_ranks=merges, special_tokens=dict(special))


class TierPacker:
    """Packs the documents of one task. ``pieces`` holds what is packed and not yet taken away.

    A piece is (document, start, its document's tokens, sequence, offset,
    sequence size, step group, ids).
    """

    def __init__(self, sizes: tuple[int, ...], task: int, step_groups: int, most_waiting: int):
        self.sizes, self.most_waiting = sorted(sizes), most_waiting
        self.waiting: dict[int, list] = defaultdict(list)  # by length
        self.lengths = 0  # bit n is set if a rest of n tokens waits
        self.tokens, self.next_sequence = 0, task << 36
        # Tokens and number of each group; a heap. Every task begins with another group.
        self.groups = [(0, turn, (task + turn) % step_groups) for turn in range(step_groups)]
        self.pieces: list[tuple] = []

    def add(self, doc, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.sizes[-1]
        for start in range(0, whole, self.sizes[-1]):
            self._emit([(doc, start, len(ids), ids[start:start + self.sizes[-1]])])
        self._wait((doc, whole, len(ids), ids[whole:]))
        if self.tokens >= self.most_waiting:
            self.pack()

    def pack(self) -> None:
        """Fill windows from the longest tier to the shortest; what can't fill one goes on waiting."""
        for shorter, size in zip([0, *self.sizes][-2::-1], self.sizes[::-1]):
            while (longest := self._longest(size)) > shorter:
                window, gap = [self._take(longest)], size - longest
                while gap and self.lengths:
                    fitting = self._longest(gap)
                    if fitting:
                        window.append(self._take(fitting))
                        gap -= fitting
                    else:  # every rest is longer: cut the shortest
                        doc, start, total, ids = self._take((self.lengths & -self.lengths).bit_length() - 1)
                        window.append((doc, start, total, ids[:gap]))
                        self._wait((doc, start + gap, total, ids[gap:]))
                        gap = 0
                if gap:
                    for rest in window:
                        self._wait(rest)
                    return
                self._emit(window)

    def finish(self) -> None:
        """Pack all that waits; the last tokens become sequences of one power of two each."""
        self.pack()
        rests = [rest for length in sorted(self.waiting, reverse=True) for rest in self.waiting[length]]
        left = sum(len(rest[3]) for rest in rests)
        while left:
            size, window = 1 << left.bit_length() - 1, []
            left -= size
            while size:
                doc, start, total, ids = rests.pop(0)
                window.append((doc, start, total, ids[:size]))
                if len(ids) > size:
                    rests.insert(0, (doc, start + size, total, ids[size:]))
                size -= len(window[-1][3])
            self._emit(window)
        self.waiting.clear()
        self.lengths = self.tokens = 0

    def _longest(self, most: int) -> int:
        return (self.lengths & (2 << most) - 1).bit_length() - 1 if self.lengths & (2 << most) - 1 else 0

    def _wait(self, rest: tuple) -> None:
        length = len(rest[3])
        if length:
            self.waiting[length].append(rest)
            self.lengths |= 1 << length
            self.tokens += length

    def _take(self, length: int) -> tuple:
        rest = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
            self.lengths ^= 1 << length
        self.tokens -= length
        return rest

    def _emit(self, window: list[tuple]) -> None:
        size = sum(len(ids) for *_, ids in window)
        tokens, turn, group = self.groups[0]
        heapreplace(self.groups, (tokens + size, turn, group))
        offset = 0
        for doc, start, total, ids in window:
            self.pieces.append((doc, start, total, self.next_sequence, offset, size, group, ids.tobytes()))
            offset += len(ids)
        self.next_sequence += 1


def pack_documents(docs: DataFrame, ranks_path: str, special_tokens: dict[str, int], end_id: int,
                   sizes: tuple[int, ...] = CONTEXT_SIZES, step_groups: int = 64, most_waiting: int = 1 << 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every token of every document in one piece of one full sequence.

    One row per piece: the id column, ``start`` (the document's tokens before
    it), ``doc_tokens`` (with the end token), ``sequence_id``, ``offset`` (where
    it begins there), ``sequence_tokens``, ``step_group`` and ``token_bytes``
    (its ids as little-endian 32-bit numbers). ``sizes`` are powers of two.

    A null or empty text is its end token alone. Null ids stay null, repeated
    rows are packed each on their own, other columns are not read, and an empty
    table gives no rows. A task that is run again must get its rows in the same
    order, as it does for tables read from files.
    """
    if any(size < 1 or size & (size - 1) for size in sizes):
        raise ValueError(f"context sizes must be powers of two, not {sizes}")
    rows = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("__text"))
    special = tuple(special_tokens.items())
    ranks = docs.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_path))
    schema = StructType([rows.schema[id_col], *PIECE_FIELDS])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks.value, special)
        packer = TierPacker(sizes, TaskContext.get().partitionId(), step_groups, most_waiting)
        id_type = None

        def packed() -> pa.RecordBatch:
            columns = list(zip(*packer.pieces))
            packer.pieces = []
            kinds = [id_type, pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=schema.names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoding.encode_to_numpy(text.as_py(), allowed_special="all")
                packer.add(doc, np.append(ids, end_id).astype("<u4"))
                if len(packer.pieces) >= PIECES_PER_OUTPUT:
                    yield packed()
        packer.finish()
        if packer.pieces:
            yield packed()

    return in_small_batches(rows).mapInArrow(pack, schema)
