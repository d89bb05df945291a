"""Infills against a plain cut, spelling variants against all pairs, nearest
vectors against a full scan. All texts and vectors are made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wagerlake.llm import fill_middle, nearest_vectors, spelling_variants

SHARED = "Ein Absatz über Öfen, den viele Texte teilen. " * 60


@pytest.mark.parametrize("unit", ["character", "word"])
def test_infill_cuts_and_round_trip(spark, unit):
    texts = [None, "", "a", "  zwei Wörter ", "holds <S> already", "日本語のテキスト" * 500, SHARED, SHARED + "x",
             "y" + SHARED, " ".join(["word"] * 9000), "z" * 200_000, SHARED]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(None, "no key", "own"), (2, "a", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    cut = fill_middle.fill_middle(docs, unit=unit, plain_percent=0)
    out = cut.withColumn("back", fill_middle.restored_text(cut.fim_text, cut.form)).collect()
    assert len(out) == len(rows)
    for r in out:
        text = r.text or ""
        units = len(text) if unit == "character" else len(text.split())
        assert (r.back, r.n_units) == (text, units)
        assert (r.form == "plain") == (not text or "<S>" in text)
        if r.form == "psm":
            prefix, rest = r.fim_text[3:].split("<S>")
            middle = rest.split("<M>")[1]
            count = len if unit == "character" else lambda t: len(t.split())
            assert (count(prefix), count(middle)) == (r.prefix_units, r.middle_units)


def test_infill_of_no_documents(spark):
    assert fill_middle.fill_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def test_near_words_are_all_pairs_one_edit_apart(spark):
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(4, 8))) for _ in range(700)}
    words |= {"aaaaa", "aaaaaa", "ababab", "bababa"}
    table = spark.createDataFrame([(w,) for w in sorted(words)] + [(None,), ("aaaaa",), ("ab",)], "word string")
    found = [tuple(sorted(r)) for r in spelling_variants.near_words(table).collect()]
    expected = {(a, b) for a in words for b in words if a < b and one_edit(a, b)}
    assert len(found) == len(set(found)) and set(found) == expected


def test_forms_lead_to_the_commonest_spelling(spark):
    counts = [("colour", 100), ("color", 40), ("colr0", 1), ("colar", 12), ("colars", 3), ("tower", 5), ("power", 5)]
    rows = {r.word: r for r in spelling_variants.spelling_forms(
        spark.createDataFrame(counts, "word string, n long")).collect()}
    assert (rows["colars"].form, rows["colars"].root, rows["colars"].form_n) == ("colar", "colour", 12)
    assert (rows["colour"].form, rows["colour"].root, rows["colour"].n_near) == (None, "colour", 1)
    assert (rows["tower"].form, rows["tower"].n_near) == (None, 1)
    assert spelling_variants.spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0


def test_word_counts_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Haus haus HAUSE Hause hause x1hause"), (2, None), (None, ""), (3, "Élan élans")],
                                 "doc_id long, text string")
    found = spelling_variants.word_counts(docs, min_count=1, typo_every=0).collect()
    assert {tuple(r) for r in found} == {("hause", 4), ("élans", 1)}


def neighbours(spark, rows, asked, **options):
    schema = "vec_id long, embedding array<float>, score string"
    table = spark.createDataFrame([(i, v, "own") for i, v in rows], schema)
    found = nearest_vectors.nearest_vectors(table, table.where(table.vec_id.isin(asked)), **options).collect()
    return {q: [(r.vec_id, r.score) for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])]
            for q in asked}


def test_nearest_vectors_reach_their_recall(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((30, 24))
    vectors = (centres[draw.integers(0, 30, 6000)] + 0.4 * draw.standard_normal((6000, 24))).astype(np.float32)
    vectors *= draw.uniform(0.2, 3, (6000, 1)).astype(np.float32)  # lengths differ, so the order is not that of angles
    vectors[2000:4000] = vectors[7]  # a third of all rows are copies
    asked = [*range(0, 6000, 100)]
    found = neighbours(spark, enumerate(vectors.tolist()), asked, k=10)
    exact, hits = vectors.astype(float), 0
    for q in asked:
        scores = exact @ exact[q]
        best = [i for i in np.lexsort((np.arange(6000), -scores)) if i != q][:10]
        assert len(found[q]) == 10
        assert np.allclose([s for _, s in found[q]], [scores[i] for i, _ in found[q]], rtol=1e-12)
        hits += len({i for i, _ in found[q]} & set(best))
    assert hits >= 0.9 * 10 * len(asked)


def test_nearest_vectors_of_odd_rows(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0]), (4, None), (5, [0.0, 0.0]), (6, [1.0, None]),
            (7, [float("nan"), 1.0]), (8, [1.0]), (3, [0.0, 2.0]), (9, [1.0, 0.0]), (None, [1.0, 1.0])]
    found = neighbours(spark, rows, [1, 3, 4, 5], k=20)
    assert found == {1: [(2, 1.0), (9, 1.0), (3, 0.0)], 3: [(1, 0.0), (2, 0.0), (9, 0.0)], 4: [], 5: []}
    assert neighbours(spark, [(1, None)], [1]) == {1: []}
