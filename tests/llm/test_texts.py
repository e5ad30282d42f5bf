"""Encoding, near-duplicates, classifiers, mixing: small made-up texts with known answers."""

import os
import random

import pytest
from pyspark.sql import functions as F

from railbird.llm import bpe, language, quality, toxicity
from railbird.llm.components import connected_components
from railbird.llm.mixture import mix_to_weights
from railbird.llm.near_duplicates import group_near_duplicates, keep_one_of_each

DOCS = "doc_id long, text string, lang string, source string, size string, id string"


def _docs(spark, rows):
    return spark.createDataFrame([(*r, *[None] * (6 - len(r))) for r in rows], DOCS)


def _words(rng, count, letters="abcdefghij"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count)]


def test_bpe_equals_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", "  ", "Hello, WORLD's  don't 12345", "ΣΑΣ İstanbul café", "a<|endoftext|>b <|startoftext|>", "漢字🙂!!", "x" * 5000,
             "Tab\tand\nline　break", "same", "same"]
    # One code point of each range that some Unicode version made a letter or a number, or gave a small letter.
    texts += [f"a{chr(c)}b1{chr(c)}!" for c in (0x88F, 0x1C89, 0x1C8A, 0xA7CB, 0xA7CE, 0xA7DC, 0x105C0, 0x10940, 0x10D40, 0x10D50, 0x11DB0,
                                                0x13460, 0x16EA0, 0x18D80, 0x1E5D0, 0x1E6C0, 0x2CEAD, 0x32000, 0x33000, 0x3D000)]
    found = bpe.decode_ids(bpe.encode_texts(_docs(spark, enumerate(texts)), path), path).orderBy("doc_id").collect()
    for row, text in zip(found, texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.decode_ids(bpe.encode_texts(_docs(spark, []), path), path).count() == 0
    odd = spark.createDataFrame([(1, None, "x"), (2, [], "x"), (3, [-1, None, 999_999_999, 320], "x")],
                                "doc_id long, token_ids array<int>, decoded string")
    assert [r["decoded"] for r in bpe.decode_ids(odd, path).orderBy("doc_id").collect()] == ["", "", library.decode([320])]


def _components(texts, percent):
    """Groups by comparing all pairs."""
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in texts}


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_all_pairs(spark, percent):
    rng = random.Random(percent)
    notice = _words(rng, 60)  # stands in many texts that differ otherwise
    texts = {}
    for group in range(12):
        base = _words(rng, 150)
        for copy in range(12):
            words = list(base)
            for _ in range(copy // 2):
                words[rng.randrange(len(words))] = "".join(rng.choices("klmno", k=6))
            texts[len(texts)] = " ".join(words + (notice if group % 3 == 0 else []))
    texts |= {500: None, 501: "", 502: "one two", 503: "One  TWO", 504: "one two three", 505: " ".join(["la"] * 4000)}
    found = group_near_duplicates(_docs(spark, texts.items()), percent=percent)
    assert {r["id"]: (r["size"], r["component"]) for r in found.collect()} == _components(texts, percent)


def test_one_of_each_group_stays(spark):
    text = " ".join(map(str, range(40)))
    docs = _docs(spark, [(3, text, "en"), (2, text, "en"), (7, None), (8, None), (9, "other words here"), (9, "other words here"), (None, text)])
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 2, 7, 8, 9]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i + 1, i) for i in range(50)] + [(100, 101), (101, 101), (100, 101)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, 100: 100, 101: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгде"}
    rows = [(i, " ".join(_words(rng, rng.randint(1, 60), letters[lang])), lang) for i, lang in enumerate([*letters] * 80)]
    docs = _docs(spark, rows + [(900, None, "aa"), (901, "123 !?", "bb"), (902, "漢字漢字", None), (903, "abc", None)])
    held_out = F.col("doc_id") % 4 == 0
    model = language.fit_languages(docs.where(~held_out))
    found = {r["doc_id"]: r for r in language.predict_languages(docs, model).collect()}
    tested = [r for i, r in found.items() if i < 240 and i % 4 == 0]
    assert sum(r["lang_pred"] == r["lang"] for r in tested) >= 0.95 * len(tested)
    assert all(0 <= r["lang_score"] <= 1 for r in found.values())
    assert [(found[i]["lang_pred"], found[i]["lang_rejected"]) for i in (900, 901)] == [("und", True)] * 2
    assert found[902]["lang_rejected"] and not found[903]["lang_rejected"]
    assert language.predict_languages(docs.limit(0), model).count() == 0
    nothing = language.fit_languages(docs.limit(0))
    assert language.predict_languages(docs.limit(0), nothing).count() == 0
    assert [x.tolist() if hasattr(x, "tolist") else x for x in language.identify(["abc", None], nothing)] == [
        ["und", "und"], [0.0, 0.0], [False, True]]


def test_unlearned_languages_of_the_same_script_are_rejected(spark):
    rng = random.Random(8)
    letters = {"aa": "abcdefgh", "bb": "efghijkl"}
    rows = [(i, " ".join(_words(rng, rng.randint(5, 80), letters[lang])), lang) for i, lang in enumerate([*letters] * 200)]
    model = language.fit_languages(_docs(spark, rows))
    foreign = [" ".join(_words(rng, 30, "cdijmnop")) for _ in range(50)]
    clean = [" ".join(_words(rng, count, letters[lang])) for count in (1, 2, 3, 30) for lang in letters for _ in range(25)]
    assert language.identify(foreign, model)[2].mean() >= 0.95
    assert language.identify(clean, model)[2].mean() <= 0.05


def _sample(spark, rows, more=""):
    return spark.createDataFrame(rows, "id long, text string, label int, weight double" + more)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(6)
    text = lambda good: " ".join(_words(rng, 60)) if good else " ".join(w.upper() + "!!" for w in _words(rng, 6) * 9)
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0), 1.0) for i in range(300)]
    model = quality.fit_quality(_sample(spark, rows[:200]))
    scores = quality.quality_scores([r[1] for r in rows[200:]] + [None, ""], model)
    assert all(0 <= s <= 1 for s in scores)
    assert sum((s >= 0.5) == bool(r[2]) for s, r in zip(scores, rows[200:])) >= 95
    docs = _docs(spark, [(1, None), (2, "x")])
    assert quality.score_quality(docs, model).columns == [*docs.columns, "quality_score"]
    assert quality.score_quality(docs.limit(0), model).count() == 0
    nothing = quality.fit_quality(_sample(spark, []))
    assert [r["quality_score"] for r in quality.score_quality(docs, nothing).collect()] == [0.5, 0.5]


def test_isotonic_steps_never_fall():
    import numpy as np
    raw, level = quality.isotonic(np.array([3.0, 1, 2, 4, 5]), np.array([0.0, 0, 1, 1, 1]))
    assert list(raw) == [1, 2.5, 4, 5] or list(raw) == [1, 2.5, 4.5]
    assert all(np.diff(level) >= 0) and 0 < level[0] and level[-1] < 1


def test_isotonic_weights_restore_shares():
    import numpy as np
    scores, labels = np.zeros(400), np.repeat([1.0, 0.0], 200)  # alike in the sample, but 9 to 1 in the table
    _, level = quality.isotonic(scores, labels, np.where(labels == 1, 9.0, 1.0))
    assert abs(level[0] - 0.9) < 0.01


def test_toxicity_chain_on_held_out_texts(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):  # made-up words stand for insults
        bad = i % 4 == 0
        words = _words(rng, 40) + (rng.choices(["zonkalot", "wurzlept", "quorx"], k=3) if bad else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(bad), 1.0, None if i % 8 == 0 else int(bad)))
    model = toxicity.fit_toxicity(_sample(spark, rows[:300], ", kind int"), ["kind", "label"])
    kind, toxic = toxicity.toxicity_scores([r[1] for r in rows[300:]], model)
    assert len(model.weights[1]) == len(model.weights[0]) + 1  # the second link sees the first one's output
    assert sum((p >= 0.5) == bool(r[2]) for p, r in zip(toxic, rows[300:])) >= 97
    docs = _docs(spark, [(1, None), (2, ""), (3, "quorx quorx wurzlept zonkalot")])
    found = {r["doc_id"]: r["p_label"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert found[1] == found[2] < 0.5 < found[3]
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    nothing = toxicity.fit_toxicity(_sample(spark, [], ", kind int"), ["kind", "label"])
    assert all(r["p_kind"] < 1e-9 and r["p_label"] < 1e-9 for r in toxicity.score_toxicity(docs, nothing).collect())


def _mix(docs, weights, **settings):
    rows = mix_to_weights(docs, [F.col("lang"), F.col("source")], weights, **settings).collect()
    used = {}
    for r in rows:
        key = (r["lang"], r["source"])
        used[key] = used.get(key, 0) + len((r["text"] or "").split())
    return rows, used


def test_shortage_goes_to_siblings_first(spark):
    rows = [(i, "w " * 10, lang, source) for i, (lang, source) in
            enumerate([("a", "x")] * 10 + [("a", "y")] * 100 + [("b", "z")] * 200)]
    chosen, used = _mix(_docs(spark, rows), {("a",): 1.0, ("b",): 1.0}, total=1000, max_epochs=2)
    # a/x can fill 200 of its 250; a/y takes the other 50, and b's half stays as it is.
    assert used == {("a", "x"): 200, ("a", "y"): 300, ("b", "z"): 500}
    assert sorted({r["epoch"] for r in chosen if r["source"] == "x"}) == [1, 2]
    # With a larger total a is full, and b gets what is left.
    _, used = _mix(_docs(spark, rows), {("a",): 9.0, ("b",): 1.0}, total=3000, max_epochs=1)
    assert used == {("a", "x"): 100, ("a", "y"): 1000, ("b", "z"): 1900}


def test_mixture_of_odd_rows(spark):
    docs = _docs(spark, [(1, None), (2, "a b", None, None), (2, "a b", None, None), (None, "c d", "en", "s"), (4, "", "xx", "s")])
    chosen, used = _mix(docs, {("xx",): 0.0}, max_epochs=1)
    assert used == {(None, None): 4, ("en", "s"): 2}
    assert mix_to_weights(docs.limit(0), [F.col("lang")], {}).count() == 0
    again = [_mix(docs, {}, total=3, seed=s)[0] for s in (1, 1)]
    assert again[0] == again[1]
