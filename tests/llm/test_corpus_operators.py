"""Every corpus operator on small invented rows: against a plain version of
the same result where there is one, and on null, empty, repeated and missing
rows.  Addresses, numbers and texts are all made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import bpe, embedding_dedup, exact_dedup, language, licenses, mixing, near_dedup, passages, privacy, quality

SCHEMA = "doc_id long, text string, lang string, source string, size int, key string, row int, mix string"


def documents(spark, texts, langs=None, sources=None):
    """Documents with columns whose names the operators use themselves."""
    n = len(texts)
    rows = zip(range(n), texts, langs or [None] * n, sources or [None] * n, range(n), ["k"] * n, range(n), ["m"] * n, strict=True)
    return spark.createDataFrame(list(rows), SCHEMA)


def words(random_, n, of=4000):
    return [f"w{random_.randrange(of)}" for _ in range(n)]


ODD = [None, "", " \n", "one", "one", "a b c", "é" * 3, "!!! ???", "x" * 200_000, "long word " * 20_000]


def operators():
    spec = bpe.read_tokenizer(os.environ["TOKENIZER_DIR"])
    network = language.ByteNetwork.fresh(["aa", "bb"])
    scorer = quality.Scorer(np.zeros(quality.FEATURES), 0.0)
    return {
        "language": lambda d: d.select("doc_id", language.language_of(F.col("text"), network)),
        "quality": lambda d: quality.score_quality(d, scorer),
        "mixing": mixing.mix_sources,
        "exact": exact_dedup.exact_duplicates,
        "exact_drop": exact_dedup.drop_exact_duplicates,
        "bpe": lambda d: bpe.encode_texts(d, spec),
        "near": near_dedup.near_duplicate_groups,
        "near_drop": near_dedup.drop_near_duplicates,
        "licenses": licenses.license_notices,
        "passages": passages.shared_passages,
        "privacy": privacy.personal_data,
    }


@pytest.mark.parametrize("name", ["language", "quality", "mixing", "exact", "exact_drop", "bpe", "near", "near_drop", "licenses", "passages", "privacy"])
def test_odd_and_empty_tables(spark, name):
    run, docs = operators()[name], documents(spark, ODD)
    expected = {"exact_drop": 8, "near_drop": 9, "licenses": 0, "passages": 0}
    assert run(docs).count() == expected.get(name, len(ODD))
    assert run(docs.where("doc_id < 0")).count() == 0


def test_languages_of_held_out_texts(spark):
    r = random.Random(4)
    kinds = {"aa": ["bala", "kama", "tara", "mana"], "bb": ["drix", "stolk", "frünt", "pluck"]}
    texts = [(k, " ".join(r.choice(kinds[k]) for _ in range(r.randint(5, 80)))) for k in r.choices(list(kinds), k=300)]
    docs = documents(spark, [t for _, t in texts], [k for k, _ in texts])
    network = language.train_language_model(docs.where("doc_id % 5 <> 0"))
    found = docs.where("doc_id % 5 = 0").select("lang", language.language_of(F.col("text"), network).alias("f")).collect()
    assert np.mean([x["lang"] == x["f"]["lang"] for x in found]) > 0.95
    assert language.train_language_model(docs.where("doc_id < 0")).labels == []


def test_quality_without_labels(spark):
    r = random.Random(5)
    good = [" ".join("".join(r.choices("abdeilmnorst", k=r.randint(3, 7))) for _ in range(60)) for _ in range(200)]
    bad = [" ".join(w.upper() + "!!###" for w in words(r, 60)) for _ in range(40)]
    docs = documents(spark, good + bad)
    kept = {x["doc_id"]: x["kept"] for x in quality.score_quality(docs, quality.train_quality_scorer(docs)).collect()}
    assert np.mean([kept[i] for i in range(200)]) > 0.98 and not any(kept[i] for i in range(200, 240))


def plain_targets(sizes, weights, share=1.5, most=2.0):
    """Give by weight, clamp what is over, and share again until nothing is."""
    capped, rest = {}, dict(zip(sizes, weights, strict=True))
    total = share * sum(sizes.values())
    while rest:
        level = (total - sum(capped.values())) / sum(rest.values())
        over = [s for s, w in rest.items() if level * w > most * sizes[s]]
        if not over:
            return capped | {s: level * w for s, w in rest.items()}
        for s in over:
            capped[s] = most * sizes[s]
            del rest[s]
    return capped


def test_mix_meets_targets(spark):
    r = random.Random(6)
    names = r.choices(["a", "b", "c", "d", None], [50, 5, 20, 10, 15], k=1500)
    docs = documents(spark, [" ".join(words(r, r.randint(0, 30))) for _ in names], sources=names)
    rows = mixing.mix_sources(docs).select("source", "mix.*").collect()
    sizes = {s: sum(x["size"] for x in rows if x["source"] == s) for s in ["a", "b", "c", "d", None]}
    for source, target in plain_targets(sizes, [3, 1, 2, 3, 1]).items():
        own = [x for x in rows if x["source"] == source]
        assert own[0]["target"] == pytest.approx(target)
        assert sum(x["size"] * x["repeats"] for x in own) == pytest.approx(target, abs=15)
    assert max(x["repeats"] for x in rows) <= 2
    assert mixing.mixed_documents(docs).count() == sum(x["repeats"] for x in rows)


def test_exact_groups_through_spill_files(spark):
    r = random.Random(7)
    texts = [f"text {r.randrange(300)} " + "x" * 500 for _ in range(1500)] + ["hot"] * 700
    want = {t: max(i for i, x in enumerate(texts) if x == t) for t in set(texts)}
    found = exact_dedup.exact_duplicates(documents(spark, texts), table_bytes=20_000).collect()
    count = Counter(texts)
    assert len(found) == len(texts)
    assert all((x["keep_id"], x["group_size"]) == (want[texts[x["doc_id"]]], count[texts[x["doc_id"]]]) for x in found)


def test_encoding_equals_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    library = tokenizers.Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    own, r = bpe.WordBpe(bpe.read_tokenizer(folder)), random.Random(8)
    texts = ["".join(r.choice("abcdehinorst") for _ in range(r.randint(1, 16))) for _ in range(4000)]
    texts += ["", "ΑΣ ΟΔΟΣ", "I've <|endoftext|>x", "a\x1cb", "漢字 12３½", "é é", "a" * 3000, "<|ENDOFTEXT|>"]
    for text, (ids, decoded) in zip(texts, own.encode(texts), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert decoded == library.decode(want, skip_special_tokens=False)


def test_near_groups_equal_brute_force(spark):
    r = random.Random(9)
    texts = []
    for _ in range(25):
        base = words(r, r.randint(30, 120))
        for _ in range(r.randint(1, 6)):
            texts.append(" ".join(w if r.random() > 0.015 else "new" for w in base))
    bags = [Counter(zip(*[t.split()[k:] for k in range(5)], strict=False)) for t in texts]
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total():
                a, b = parent[i], parent[j]
                parent = [min(a, b) if p in (a, b) else p for p in parent]
    found = {x["doc_id"]: x["group_id"] for x in near_dedup.near_duplicate_groups(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == parent


def test_signatures_estimate_weighted_similarity():
    r = np.random.default_rng(10)
    elements, counts, row = [], [], []
    for k in range(60):
        common = r.integers(1, 1 << 60, 40)
        for side in (0, 1):
            elements += [*common, *r.integers(1, 1 << 60, 20)]
            counts += [3] * 40 + [2] * 20
            row += [2 * k + side] * 60
    signature = near_dedup.bag_signatures(np.array(elements, np.uint64), np.array(counts), np.array(row), 120, 256)
    assert (signature[::2] == signature[1::2]).mean() == pytest.approx(120 / 200, abs=0.03)


def test_license_notices_are_found_and_told_apart(spark):
    r = random.Random(11)
    texts = [" ".join([*words(r, 30), n + ".", *words(r, 20)]) for n in licenses.NOTICES.values()] + [" ".join(words(r, 200))]
    found = licenses.license_notices(documents(spark, texts)).collect()
    assert [(x["doc_id"], x["license"], x["start_word"]) for x in sorted(found)] == [(i, n, 30) for i, n in enumerate(licenses.NOTICES)]


def test_license_texts_and_short_notices(spark):
    r = random.Random(18)
    texts = [" ".join([*words(r, 30), text, *words(r, 20)]) for _, text in licenses.TEXTS] + ["Copyright 2020 Example. All rights reserved.", "all reserved rights"]
    found = licenses.license_notices(documents(spark, texts)).collect()
    want = [(i, name, 30) for i, (name, _) in enumerate(licenses.TEXTS)] + [(len(licenses.TEXTS), "All-Rights-Reserved", 3)]
    assert [(x["doc_id"], x["license"], x["start_word"]) for x in sorted(found)] == want


def test_shared_passages_with_changes(spark):
    r = random.Random(12)
    exact, fuzzy, short = words(r, 60), words(r, 90), words(r, 40)
    changed = [*fuzzy[:30], "other", *fuzzy[31:55], "more", *fuzzy[55:]]
    parts = [words(r, 50) + exact, exact + words(r, 9), fuzzy + words(r, 30), words(r, 7) + changed, short + words(r, 30), words(r, 5) + short, exact]
    found = passages.shared_passages(documents(spark, [" ".join(p) for p in parts])).collect()
    assert {x["doc_id"] for x in found} == {0, 1, 2, 3, 6}
    spans = {(x["doc_id"], x["start_word"], x["end_word"]) for x in found}
    assert {(0, 50, 110), (1, 0, 60), (2, 0, 90), (3, 7, 98), (6, 0, 60)} <= spans


def test_passages_with_unrelated_text_between(spark):
    r = random.Random(14)
    head, foot = words(r, 60), words(r, 60)
    texts = [" ".join([*head, *words(r, 100), *foot]) for _ in range(2)]
    found = passages.shared_passages(documents(spark, texts)).collect()
    assert {(x["doc_id"], x["start_word"], x["end_word"]) for x in found} == {(i, *span) for i in (0, 1) for span in ((0, 60), (160, 220))}


def test_every_place_of_a_repeated_passage(spark):
    r = random.Random(15)
    passage = words(r, 60)
    texts = [" ".join(passage), " ".join([*passage, *words(r, 80), *passage, *passage])]
    found = passages.shared_passages(documents(spark, texts)).where("not kept").collect()
    assert sorted((x["doc_id"], x["start_word"], x["end_word"]) for x in found) == [(1, 0, 60), (1, 140, 200), (1, 200, 260)]


def test_passages_whose_parts_stand_elsewhere(spark):
    r = random.Random(16)
    texts, shared = [], []
    for _ in range(20):
        parts = [words(r, 12) for _ in range(5)]
        texts += [" ".join([*words(r, 20), *p, *words(r, 20)]) for p in parts]
        shared += [" ".join([*words(r, 30), *sum(parts, []), *words(r, 30)]) for _ in range(2)]
    found = passages.shared_passages(documents(spark, texts + shared)).collect()
    assert sorted((x["doc_id"], x["start_word"], x["end_word"]) for x in found) == [(100 + i, 30, 90) for i in range(40)]


def test_passages_of_which_an_earlier_text_has_almost_all(spark):
    r = random.Random(18)
    texts, shared = [], []
    for _ in range(20):
        other, passage = words(r, 60), words(r, 52)
        texts += [" ".join([*words(r, 20), *passage[cut : cut + 46], *words(r, 20)]) for cut in (0, 6, 3)]
        shared += [" ".join([*words(r, 30), *other, *words(r, 30), *passage, *words(r, 30)]) for _ in range(2)]
    found = passages.shared_passages(documents(spark, texts + shared)).where("not kept").collect()
    want = [(61 + 2 * i, 60 + 2 * i, *span) for i in range(20) for span in ((30, 90), (120, 172))]
    assert sorted((x["doc_id"], x["other_id"], x["start_word"], x["end_word"]) for x in found) == want


def test_passages_with_many_words_changed(spark):
    r = random.Random(17)
    texts = []
    for _ in range(200):
        passage = words(r, 80)
        changed = set(r.sample(range(80), 12))
        texts += [" ".join([*words(r, 40), *(f"other{r.random()}" if side and i in changed else w for i, w in enumerate(passage)), *words(r, 40)]) for side in (0, 1)]
    found = passages.shared_passages(documents(spark, texts)).where("not kept").collect()
    assert len({x["doc_id"] // 2 for x in found if x["doc_id"] // 2 == x["other_id"] // 2}) >= 198


def test_passages_of_few_words_repeated(spark):
    texts = ["again and " * 5000, "again and " * 20_000]
    found = passages.shared_passages(documents(spark, texts)).where("not kept").collect()
    covered = {i for x in found for i in range(x["start_word"], x["end_word"])}
    assert len(covered) == 40_000 and len(found) < 20


def test_personal_data_places(spark):
    text = "é😀 mail a.b@mail.example.com now 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111 not 4111 1111 1111 1112, +1 (377) 555-0271."
    row = privacy.personal_data(documents(spark, [text, "clean text 12"])).select("doc.doc_id", "base", "spans").orderBy("doc_id").collect()
    held = [(s["kind"], text[s["start"] : s["end"]]) for s in row[0]["base"]]
    assert held == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (377) 555-0271")]
    assert set(row[0]["base"]) <= set(row[0]["spans"]) and row[1]["spans"] == []


def test_phone_numbers_without_a_plus(spark):
    r = random.Random(19)  # all numbers are made up
    texts = [f"{r.choice(['phone', 'call', 'see', 'text'])} +1 ({r.randint(200, 899)}) 555-{r.randint(1000, 9999)} now" for _ in range(300)]
    texts += [f"sum +{r.randint(10, 99)} - {r.randint(10, 99)} here" for _ in range(60)]
    texts += ["phone: (377) 555-0271", "order 100-200-3000"]
    rows = privacy.personal_data(documents(spark, texts)).where("doc.doc_id >= 360").select("doc.text", "base", "spans").collect()
    assert {x["text"]: [x["text"][s["start"] : s["end"]] for s in x["spans"]] for x in rows} == {texts[-2]: ["(377) 555-0271"], texts[-1]: []}
    assert not any(x["base"] for x in rows)


def test_vector_links_equal_brute_force(spark):
    r = np.random.default_rng(13)
    centres = r.normal(size=(150, 24))
    x = centres[r.integers(0, 150, 900)] + r.normal(size=(900, 24)) * r.choice([0.05, 0.22, 0.6], (900, 1))
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0] * 3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    least = np.arange(900)
    for _ in range(900):
        new = np.minimum(least, np.where(close, least[None], 900).min(axis=1))
        if (new == least).all():
            break
        least = new
    for block in (8192, 40):
        found = {v["vec_id"]: v for v in embedding_dedup.vector_links(table, block=block).collect()}
        assert [found[i]["n_links"] for i in range(900)] == close.sum(axis=1).tolist()
        assert [found[i]["component_id"] for i in range(900)] == least.tolist()
        assert all(found[900 + i]["n_links"] == 0 for i in range(len(odd)))
    assert embedding_dedup.vector_links(table.where("vec_id < 0")).count() == 0
