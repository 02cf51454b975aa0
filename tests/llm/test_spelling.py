"""Spelling variants against a comparison of all words in plain Python."""

import random
from collections import Counter

from toxlake.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(occurrences, least_length, least_count, ratio):
    n = {w: k for w, k in Counter(occurrences).items() if w is not None and len(w) >= least_length and k >= least_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}
    rows = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return rows


def test_acceptor_pairs_match_comparison():
    rng = random.Random(2)
    for _ in range(300):
        words = sorted({"".join(rng.choices("abé", k=rng.randrange(7))) for _ in range(rng.randrange(1, 25))})
        pairs = [tuple(sorted(p)) for p in spelling.Acceptor(words).one_edit_pairs()]
        assert len(pairs) == len(set(pairs))
        assert set(pairs) == {(a, b) for a in words for b in words if a < b and one_edit(a, b)}


def test_equal_endings_share_states():
    words = sorted(a + b for a in "abcdefgh" for b in ("tion", "ting", "ted"))
    assert len(spelling.Acceptor(words).edges) < 12


def test_variants_match_comparison(spark):
    rng = random.Random(4)
    occurrences = [None, "", "short"] * 9
    for _ in range(260):
        word = "".join(rng.choices("abcñ", [4, 3, 2, 1], k=rng.randrange(4, 10)))
        occurrences += [word] * rng.choice([1, 2, 3, 5, 9, 30, 200, 2000])
    for base, count in (("separate", 900), ("seperate", 100), ("seperte", 12), ("seprte", 2)):  # a chain of forms
        occurrences += [base] * count
    words = spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int")
    for settings in ((5, 2, 5), (6, 5, 2)):
        got = spelling.spelling_variants(words, *settings)
        assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        rows = [tuple(r) for r in got.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == by_hand(occurrences, *settings)
    assert spelling.spelling_variants(words.limit(0)).collect() == []


def test_very_long_words(spark):
    long = "ab" * 30_000
    pairs = list(spelling.near_pairs([long, long + "b", "b" + long[1:]], len(long), True))
    assert [tuple(sorted(p)) for p in pairs] == [(long, long + "b")]


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Don't ÉTÉ-x2y ŒUVRE"), (2, None), (3, "12")], "doc_id long, text string")
    assert sorted(tuple(r) for r in spelling.letter_runs(docs).collect()) == [
        (1, "don"), (1, "t"), (1, "uvre"), (1, "x"), (1, "y"), (1, "ÉtÉ")]
