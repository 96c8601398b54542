from __future__ import annotations

import random
from collections import Counter

import pytest

from cashlane.llm import spelling
from cashlane.llm.spelling import spelling_groups, word_counts


def edits(word, letters):
    """All words one inserted, deleted or replaced letter away."""
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters}
            | {a + c + b[1:] for a, b in cut if b for c in letters}) - {word}


def expected(counts, times=5):
    letters, rows = {c for w in counts for c in w}, {}
    for word, n in counts.items():
        near = [w for w in edits(word, letters) if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= times * n else None
        rows[word] = form, n, len(near), counts[form] if form else None
    result = set()
    for word, (form, *rest) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        result.add((word, form, root, *rest))
    return result


def invented_words(seed, letters, sizes, n):
    """Made-up words and counts, with misspellings and anagrams of one another."""
    draw, words = random.Random(seed), set()
    while len(words) < n:
        word = "".join(draw.choices(letters, k=draw.choice(sizes)))
        words |= {word, "".join(draw.sample(word, len(word)))}
        near = sorted(edits(word, letters))
        words |= set(draw.sample(near, min(3, len(near))))
    return {w: int(10 ** draw.uniform(0, 5)) for w in sorted(words) if w}


@pytest.mark.parametrize("branch, letters, sizes, n", [
    (8192, "abé", range(1, 7), 600), (20, "abcdeéß", range(1, 9), 1500), (100, "etaoinsrhü", [7, 8, 8, 8, 41, 45], 3000)])
def test_groups_equal_brute_force(spark, monkeypatch, branch, letters, sizes, n):
    monkeypatch.setattr(spelling, "BRANCH_WORDS", branch)
    counts = invented_words(branch, letters, sizes, n)
    words = spark.createDataFrame(list(counts.items()), "word string, n long").selectExpr("*", "1 AS form", "2 AS best").repartition(3)
    got = spelling_groups(words).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(got) == len(counts) and set(map(tuple, got)) == expected(counts)


def test_very_long_words(spark):
    long = "ab" * 100_000
    rows = [(long, 100), (long + "c", 1), (long[1:] + "b", 2), ("c" * 300, 50), ("c" * 299, 10)]
    got = {r.word: r for r in spelling_groups(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got[long + "c"].form == long and got[long].n_near == 1
    assert got["c" * 299].form == "c" * 300 and got[long[1:] + "b"].n_near == 0


def test_empty_table(spark):
    assert spelling_groups(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_that_never_end_are_refused(spark):
    with pytest.raises(ValueError):
        spelling_groups(spark.createDataFrame([("a", 1)], "word string, n long"), times=1)


def test_words_of_texts(spark):
    rows = [(None,), ("",), ("Bonjour, BONJOUR!\nbonjour-bonjour",), ("Élan9vital élans",), ("x" * 300_000,), ("short word",)] * 2
    texts = spark.createDataFrame(rows, "text string").selectExpr("*", "'x' AS word")
    got = {r.word: r.n for r in word_counts(texts, min_letters=5, min_count=2).collect()}
    assert got == Counter({"bonjour": 8, "vital": 2, "élans": 2, "short": 2, "x" * 300_000: 2})
