"""Hard negatives, packing and the filter audit against brute force, on small made-up rows."""

import os
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railbird.llm.filter_audit import audit_filters, count_combinations, paths_through
from railbird.llm.hard_negatives import mine_hard_negatives
from railbird.llm.packing import TierPacker, pack_documents

VECTORS = "id long, label int, vector array<double>, score string"


def _negatives_by_force(rows, anchors):
    rows = [(i, l, np.array(v)) for i, l, v, _ in rows if i is not None and l is not None and v is not None]
    found = []
    for anchor, label, own in rows:
        if anchor not in anchors:
            continue
        ranked = sorted((-int(own @ v), i, l) for i, l, v in rows if i != anchor and len(v) == len(own))
        for positive, positive_id, _ in [r for r in ranked if r[2] == label][:5]:
            fitting = [r for r in ranked if r[2] != label and 80 * -positive <= 100 * -r[0] <= 100 * -positive][:5]
            found += [(anchor, positive_id, rank, i, -positive, -s) for rank, (s, i, _) in enumerate(fitting, 1)]
    return sorted(found)


@pytest.mark.parametrize("shared", [0, 1.5])
def test_negatives_equal_brute_force(spark, shared):
    rng = np.random.default_rng(5)
    vectors = np.rint((rng.standard_normal((500, 8)) + shared) * rng.uniform(1, 40, (500, 1)))
    vectors[100:250] = vectors[100]  # many rows with one vector
    rows = [(i, int(rng.integers(0, 4)), [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    rows += [(900, None, [1.0] * 8, "x"), (901, 1, None, "x"), (None, 1, [1.0] * 8, "x"), (902, 1, [3.0, 4.0], "x"),
             (903, 2, [3.0, 4.0], "x"), (904, 1, [4.0, 4.0], "x"), (905, 3, [0.0] * 8, "x")]
    df = spark.createDataFrame(rows, VECTORS)
    anchors = df.where("id % 25 = 0 or id = 902 or id = 905 or id is null")
    found = mine_hard_negatives(df, anchors.union(anchors), rows_per_shard=60, anchors_per_block=10)
    expected = _negatives_by_force(rows, {*range(0, 500, 25), 900, 902, 905})
    assert sorted(map(tuple, found.collect())) == expected
    assert (902, 904, 1, 903, 28, 25) in expected


def test_negatives_of_nothing(spark):
    none = spark.createDataFrame([], VECTORS)
    assert mine_hard_negatives(none, none).count() == 0
    alone = spark.createDataFrame([(1, 1, [1.0], "x")], VECTORS)
    assert mine_hard_negatives(alone, alone).count() == 0


@pytest.mark.parametrize("lengths", [[1], [5000, 3], [700] * 9, [2048, 1024, 1500, 90, 90, 300, 7] * 20, []])
def test_windows_are_full(lengths):
    packer = TierPacker((256, 512, 1024, 2048), task=3, step_groups=4, most_waiting=10_000)
    for doc, length in enumerate(lengths):
        packer.add(doc, np.arange(length, dtype="<u4") + doc * 10_000)
    packer.finish()
    sequences, documents = {}, {}
    for doc, start, total, sequence, offset, size, group, ids in packer.pieces:
        sequences.setdefault((sequence, size, group), []).append((offset, len(ids) // 4))
        documents.setdefault(doc, []).append((start, np.frombuffer(ids, "<u4").tolist()))
        assert total == lengths[doc]
    for (_, size, _), pieces in sequences.items():
        assert size & (size - 1) == 0 and size <= 2048
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)])]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] == size
    for doc, length in enumerate(lengths):
        assert sum((ids for _, ids in sorted(documents[doc])), []) == [doc * 10_000 + i for i in range(length)]
    tokens = [sum(size for _, size, own in sequences if own == group) for group in range(4)]
    assert max(tokens) - min(tokens) <= 2048


def test_packed_tokens_are_those_of_the_tokenizer(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = ["A short text.", "", None, "one two  three\n\n" * 900, "<|endoftext|> is <|endof text|> 汉字 é 1²", "A short text.", " " * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    pieces = pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", {"<|endoftext|>": 50256}, end_id=1, sizes=(64, 256))
    found = {}
    for row in pieces.orderBy("doc_id", "start").collect():
        found.setdefault(row["doc_id"], []).extend(np.frombuffer(bytes(row["token_bytes"]), "<u4").tolist())
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    assert pack_documents(docs.limit(0), f"{folder}/byte_bpe_50k.tiktoken", {}, end_id=1).count() == 0
    with pytest.raises(ValueError, match="powers of two"):
        pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", {}, end_id=1, sizes=(100,))


def test_every_order_is_counted_once():
    paths = paths_through(5)
    assert len(paths) == 80
    for size in range(5):  # every order passes exactly one edge per step
        assert sum(n for (applied, _), n in paths.items() if applied.bit_count() == size) == 120


def test_audit_equals_applying_every_order(spark):
    docs = [(1, "a", "s"), (2, "a", "t"), (3, "ab", "s"), (4, "b", None), (5, "", "s"), (6, None, "s"), (7, "a", "s"), (8, "ab", ""),
            (9, "c", "t")]
    labels = spark.createDataFrame([(1, True), (2, True), (3, False), (7, True), (99, True)], "doc_id long, good boolean")
    text = F.coalesce("text", F.lit(""))
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    found = audit_filters(count_combinations(table, [text.contains("a"), text.contains("b")], F.col("source"), labels), "ABE", ["good"])

    fails, seen = {}, set()
    for doc, text, source in docs:
        text = text or ""
        fails[doc] = (source or "", {f for f, failing in zip("ABE", ("a" in text, "b" in text, text in seen)) if failing})
        seen.add(text)
    expected = []
    for part in ("", "s", "t"):
        own = {doc: failed for doc, (source, failed) in fails.items() if source == part}
        removals, rows = dict.fromkeys("ABE", 0), []
        for order in permutations("ABE"):
            left = dict(own)
            for step, name in enumerate(order, 1):
                removed = [doc for doc, failed in left.items() if name in failed]
                left = {doc: failed for doc, failed in left.items() if name not in failed}
                removals[name] += len(removed)
                rows.append((part, "".join(order), step, len(left), len(removed), sum(name in f for f in own.values()) - len(removed),
                             sum(f == {name} for f in own.values()), len({1, 2, 7} & set(removed))))
        expected += [(*row, removals[row[1][row[2] - 1]]) for row in rows]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert audit_filters(count_combinations(table.limit(0), [], F.col("source"), labels), "E", ["good"]).count() == 0
