"""The corpus pipeline as a whole, on made-up documents."""

from __future__ import annotations

import os
import random
import string
import time

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from salesmart.llm.bpe import read_tokenizer, WordBpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, _key string, _row string"


def corpus(spark, folder, rows) -> str:
    spark.createDataFrame([(*r, None, "i", "k", "r") for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def rows():
    r = random.Random(4)
    kinds = {"aa": ["bala", "kama", "tara", "mana"], "bb": ["drix", "stolk", "frünt", "pluck"]}
    made = []
    for n in range(300):
        lang = r.choice([*kinds])
        text = " ".join(r.choice(kinds[lang]) + r.choice(kinds[lang]) for _ in range(60))
        made.append((n, text, lang, f"s{n % 3}"))
    return made


def test_odd_rows_and_a_restart(spark, tmp_path, monkeypatch):
    made = rows()
    copies = [(1000 + n, *r[1:]) for n, r in enumerate(made[:20])]
    near = [(2000 + n, r[1] + " kama", *r[2:]) for n, r in enumerate(made[20:40])]
    odd = [(3000, None, None, None), (3001, "", None, "s1"), (3002, "12 !!", None, "s1"), (None, made[41][1], "aa", None), made[50], made[50]]
    data = corpus(spark, tmp_path / "in", made + copies + near + odd)

    ran = []
    def counted(name, stage, fail=False):
        def run(spark, docs, sf_dir):
            if fail:
                raise OSError("made up for the test")
            ran.append(name)
            return stage(spark, docs, sf_dir)
        return name, run

    folder, stages = str(tmp_path / "out"), corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, f, fail=n == "mix") for n, f in stages])
    with pytest.raises(OSError, match="made up"):
        corpus_pipeline.run(spark, data, folder)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, f) for n, f in stages])
    found = corpus_pipeline.run(spark, data, folder)
    assert ran == ["language", "exact_dedup", "near_dedup", "mix", "encode"]

    kept = {r["doc_id"] for r in found.select("doc_id").collect()}
    assert not kept & {3000, 3001, 3002} and not kept & set(range(20)) and not kept & set(range(2000, 2020))
    assert kept == {r["doc_id"] for r in corpus_pipeline.run(spark, data).select("doc_id").collect()}


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus(spark, tmp_path, [])).count() == 0


def test_long_words_encode_in_time():
    """A megabyte without a blank, and random letters that merge in many ways."""
    folder = os.environ["TOKENIZER_DIR"]
    bpe, library = WordBpe(read_tokenizer(folder)), Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    r = random.Random(7)
    for _ in range(3000):
        symbols = bpe._symbols("".join(r.choices("aeinrst", k=r.randint(1, 60))) + bpe.end)
        assert bpe._merge(symbols) == bpe._merge_long(symbols)
    for letters, size in (("acgt", 1_000_000), (string.ascii_lowercase, 200_000), ("ab", 100_000)):
        word = "".join(r.choices(letters, k=size))
        start = time.perf_counter()
        (ids,) = bpe.encode_words([word])
        assert time.perf_counter() - start < 60
        assert ids == library.encode(word, add_special_tokens=False).ids
