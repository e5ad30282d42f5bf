"""Byte-pair encoding and decoding of whole texts with a word-level BPE vocabulary.

A word's merges are taken from a priority queue of merge ranks over a doubly
linked list of symbols; queue entries whose symbols have meanwhile been merged
are stale and skipped. Decoding looks up the vocabulary strings of the ids and
concatenates them, one space between two tokens, as the vocabulary's own
library does for a file without a decoder.

Letters and numbers are those of Unicode 16 and small letters those of Unicode
17, as in the vocabulary's own library, whichever versions Python and
``regex`` know.

Tokenizing needs no shuffle: each Arrow batch of texts is encoded where it is
read. Words repeat, so each Python worker remembers the pieces of the words it
has met, up to ``MEMO_WORDS`` of them.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from railbird.llm.tables import in_small_batches

MEMO_WORDS = 250_000
MEMO_WORD_CHARS = 64
ROWS_PER_OUTPUT = 256

# Letters and numbers that Unicode 16 added.
UNICODE_16_LETTERS = regex.compile(
    "[\u1C89-\u1C8A\uA7CB-\uA7CD\uA7DA-\uA7DC\U000105C0-\U000105F3\U00010D40-\U00010D65\U00010D6F-\U00010D85"
    "\U00010EC2-\U00010EC4\U00011380-\U00011389\U0001138B\U0001138E\U00011390-\U000113B5\U000113B7\U000113D1"
    "\U000113D3\U000116D0-\U000116E3\U00011BC0-\U00011BE0\U00011BF0-\U00011BF9\U00013460-\U000143FA"
    "\U00016100-\U0001611D\U00016130-\U00016139\U00016D40-\U00016D6C\U00016D70-\U00016D79\U00018CFF"
    "\U0001CCF0-\U0001CCF9\U0001E5D0-\U0001E5ED\U0001E5F0-\U0001E5FA]")
# The small letters of capitals that Unicode 16 and 17 added.
RECENT_SMALL = {0x1C89: 0x1C8A, 0xA7CB: 0x0264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB,
                0xA7DC: 0x019B, **{capital: capital + 0x20 for capital in range(0x10D50, 0x10D66)},
                **{capital: capital + 0x1B for capital in range(0x16EA0, 0x16EB9)}}
NO_LETTER = "\uFFFE"


@lru_cache(maxsize=1)
def recent_letters() -> dict[int, str]:
    """Code points to translate before words are split: letters and numbers for ``regex`` that Unicode 16 doesn't have."""
    unassigned = "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn")
    return {ord(c): NO_LETTER for c in regex.findall(r"[\p{L}\p{N}]", unassigned) if not UNICODE_16_LETTERS.match(c)}


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def merge_symbols(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Apply the ranked merges to one word, lowest rank first, leftmost first on ties."""
    size = len(symbols)
    symbols = list(symbols)
    after = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    # The rank of the pair that starts at each symbol; a queue entry that disagrees is stale.
    current = [ranks.get(pair, -1) for pair in zip(symbols, symbols[1:])] + [-1]
    queue = [rank * size + i for i, rank in enumerate(current) if rank >= 0]
    heapq.heapify(queue)
    while queue:
        rank, i = divmod(heapq.heappop(queue), size)
        if current[i] != rank:
            continue
        j = after[i]
        symbols[i] += symbols[j]
        symbols[j] = ""
        current[j] = -1
        after[i] = k = after[j]
        if k < size:
            before[k] = i
            current[i] = rank = ranks.get((symbols[i], symbols[k]), -1)
            if rank >= 0:
                heapq.heappush(queue, rank * size + i)
        else:
            current[i] = -1
        h = before[i]
        if h >= 0:
            current[h] = rank = ranks.get((symbols[h], symbols[i]), -1)
            if rank >= 0:
                heapq.heappush(queue, rank * size + h)
    return [s for s in symbols if s]


class _Pieces(dict):
    """Word -> its ids as little-endian int32 bytes."""

    def __init__(self, bpe: "WordBpe"):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, word: str) -> bytes:
        found = np.array([self.bpe.vocab[t] for t in self.bpe.split_word(word)], dtype="<i4").tobytes()
        if len(word) <= MEMO_WORD_CHARS:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = found
        return found


class WordBpe:
    """A BPE vocabulary file whose tokens mark word ends, with its normalisation and split."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.vocab: dict[str, int] = dict(model["vocab"])
        pairs = (m if isinstance(m, list) else m.split(" ", 1) for m in model["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.word_end = model["end_of_word_suffix"]
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.vocab.update(special)
        self.strings = {i: s for s, i in self.vocab.items()}
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.pieces = _Pieces(self)
        self.special_pieces = {s: np.array([i], dtype="<i4").tobytes() for s, i in special.items()}
        self.symbols = byte_symbols()
        self.recent = recent_letters()
        self.rare = np.zeros(0x110000, dtype=bool)
        self.rare[[*self.recent, *RECENT_SMALL]] = True
        self.by_id = pa.array([self.strings.get(i, "") for i in range(max(self.strings) + 1)], pa.string())

    def split_word(self, word: str) -> list[str]:
        symbols = [self.symbols[b] for b in word.encode("utf-8", "replace")]
        symbols[-1] += self.word_end
        return [s for s in merge_symbols(symbols, self.ranks) if s in self.vocab]

    def split_text(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text)
        # Lower-cased character by character: a capital sigma at a word's end stays a plain sigma.
        text = "σ".join(part.lower() for part in text.split("Σ"))
        if text.isascii() or not self.rare[np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")].any():
            return self.words.findall(text)
        text = text.translate(RECENT_SMALL)
        return [text[slice(*word.span())] for word in self.words.finditer(text.translate(self.recent))]

    def encode_pieces(self, text: str) -> list[bytes]:
        pieces = self.pieces
        if not self.special.search(text):
            return [pieces[w] for w in self.split_text(text)]
        out, at = [], 0
        for match in self.special.finditer(text):
            out += [pieces[w] for w in self.split_text(text[at:match.start()])]
            out.append(self.special_pieces[match[0]])
            at = match.end()
        return out + [pieces[w] for w in self.split_text(text[at:])]

    def encode(self, text: str | None) -> list[int]:
        return np.frombuffer(b"".join(self.encode_pieces(text or "")), dtype="<i4").tolist()

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The vocabulary strings of each list of ids, joined by spaces."""
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy()])
        flat = pc.fill_null(ids.flatten(), -1).to_numpy()
        known = (flat >= 0) & (flat < len(self.by_id))
        ends = np.concatenate([[0], np.cumsum(known)])[ends]
        strings = self.by_id.take(pa.array(flat[known]))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), strings), " ")


@lru_cache(maxsize=2)
def _loaded(vocabulary: str) -> WordBpe:
    return WordBpe(vocabulary)


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file that the driver can open; a few megabytes, sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary_path: str, text_col: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) plus the ``token_ids`` of each whole text.

    A null or empty text has no ids. Repeated rows are encoded each on their
    own. An input column named ``token_ids`` is replaced. An empty table gives
    an empty table.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != "token_ids"]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.col(text_col), F.lit("")).alias("__text"))
    schema = StructType([rows.schema[c] for c in kept] + [StructField("token_ids", ArrayType(IntegerType(), False), False)])
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(vocabulary.value)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_OUTPUT):
                batch = whole.slice(start, ROWS_PER_OUTPUT)
                ids = [b"".join(bpe.encode_pieces(text)) for text in batch.column(len(kept)).to_pylist()]
                ends = np.cumsum([0] + [len(x) // 4 for x in ids], dtype=np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"), pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(ends), flat)],
                                                 names=[*kept, "token_ids"])

    return in_small_batches(rows).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, vocabulary_path: str, ids_col: str = "token_ids") -> DataFrame:
    """All columns of ``encoded`` plus ``decoded``, the text that the ids of each row stand for.

    Null or no ids decode to the empty string; ids that the vocabulary lacks
    are skipped. An input column named ``decoded`` is replaced. An empty table
    gives an empty table.
    """
    rows = encoded.drop("decoded")
    names = rows.columns
    at = names.index(ids_col)
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(vocabulary.value)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_OUTPUT):
                batch = whole.slice(start, ROWS_PER_OUTPUT)
                yield pa.RecordBatch.from_arrays([*batch.columns, bpe.decode(batch.column(at))], names=[*names, "decoded"])

    return in_small_batches(rows).mapInArrow(decode, StructType(rows.schema.fields + [StructField("decoded", StringType(), False)]))
