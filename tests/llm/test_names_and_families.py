"""Operators that return whole rows take any column name, and near duplicates
equal a comparison of all pairs in a large family just under the threshold.
All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from salesmart.llm.exact_dedup import drop_exact_duplicates
from salesmart.llm.mixing import mix_sources, mixed_documents
from salesmart.llm.near_dedup import drop_near_duplicates, near_duplicate_groups

NAMES = ["_id", "_hash", "_key", "_keep", "_row", "_plan", "doc", "row", "plan", "key", "dropped_id", "source_size", "id", "text_hash"]


@pytest.mark.parametrize("keep", [drop_near_duplicates, drop_exact_duplicates, mixed_documents, mix_sources])
def test_any_column_name(spark, keep):
    rows = [(i, f"some words of text {i // 2} that repeat", "s", *(f"{n}{i}" for n in NAMES)) for i in range(8)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *NAMES])
    found = keep(docs).drop("mix")
    assert found.columns == docs.columns
    assert {tuple(r) for r in found.collect()} <= set(rows) and found.count() >= 4


def similar(a: Counter, b: Counter) -> bool:
    both = sum((a & b).values())
    return both >= 0.8 * (sum(a.values()) + sum(b.values()) - both)


def test_family_around_the_threshold(spark):
    """Copies of one text with more and more changed words, and copies of
    those: many are nearly, but not quite, similar enough."""
    r = random.Random(11)
    base = [f"w{r.randrange(10**6)}" for _ in range(150)]
    texts = [base]
    for _ in range(260):
        copy = [*r.choice(texts[:1] * 4 + texts)]
        for at in r.sample(range(150), r.randint(0, 9)):
            copy[at] = f"x{r.randrange(10**6)}"
        texts.append(copy)
    bags = [Counter(tuple(t[k : k + 5]) for k in range(146)) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and similar(bags[i], bags[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {x["doc_id"]: x["group_id"] for x in near_duplicate_groups(docs).collect()}
    assert 10 < len(set(group)) < 250
    assert [found[i] for i in range(len(texts))] == group
