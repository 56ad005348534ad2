"""Near words and forms against a plain comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from salesmart.llm.spelling import spelling_variants, word_counts


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(a == b[:k] + b[k + 1 :] for k in range(len(b)))


def plain(counts):
    rows = {}
    for word, n in counts.items():
        near = [x for x in counts if one_letter_apart(word, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        rows[word] = (best if best and counts[best] >= 2 * n else None, n, len(near))
    return rows


def check(spark, counts, **options):
    table = spark.createDataFrame([(w, n, "r") for w, n in counts.items()], "word string, n int, root string")
    found = {r["word"]: r for r in spelling_variants(table, **options).collect()}
    expected = plain(counts)
    assert {w: (r["form"], r["n"], r["n_near"]) for w, r in found.items()} == expected
    for word, row in found.items():
        last = word
        while expected[last][0]:
            last = expected[last][0]
        assert row["root"] == last
        assert row["form_n"] == (counts[row["form"]] if row["form"] else None)


@pytest.mark.parametrize("cell", [20, 40_000])
def test_random_words(spark, cell):
    r = random.Random(3)
    words = {"".join(r.choices("abcé", k=r.randint(1, 7))) for _ in range(900)}
    check(spark, {w: r.choice([3, 3, 5, 9, 40, 300]) for w in words}, cell_words=cell)


def test_anagrams_ties_and_long_words(spark):
    letters = "abcdefgh"
    anagrams = {letters[k:] + letters[:k] for k in range(8)} | {"abcdefhg", "bacdefgh"}
    long = "x" * 5000
    chain = {"aaaaa": 3, "aaaab": 6, "aaabb": 12, "aabbb": 24, "abbbb": 48}
    check(spark, dict.fromkeys(anagrams, 4) | chain | {long: 3, long + "x": 6, "y" + long[1:]: 6, "日本語": 3, "日本": 7, "😀本": 7})


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    odd = spark.createDataFrame([(None, 3), ("", 3), ("alone", 3)], "word string, n long")
    assert [tuple(r) for r in spelling_variants(odd).collect()] == [("alone", None, "alone", 3, 0, None)]


def test_words_of_texts(spark):
    texts = [None, "", "Hello hello, HELLO!", "ÉCOLE École école école", "four four four", "don't_stop1stops stops", "stops"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    assert {tuple(r) for r in word_counts(docs).collect()} == {("hello", 3), ("stops", 3)}
    assert {tuple(r) for r in word_counts(docs, min_count=2).collect()} == {("hello", 3), ("stops", 3), ("école", 2), ("École", 2)}
