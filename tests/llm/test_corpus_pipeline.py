"""The stages of the corpus pipeline on small made-up documents, odd ones among them."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, row int, kept string, size string"


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeinorstl", k=rng.randint(3, 8))) for _ in range(n))


def _table(spark, texts: dict[int | None, str | None], repeat: tuple[int, ...] = ()):
    rows = [(i, x, None, f"s{(i or 0) % 2}", len(x or ""), "other", 7, None, "large") for i, x in texts.items()]
    return spark.createDataFrame(rows + [r for r in rows if r[0] in repeat], SCHEMA)


def test_rejected_documents_go_and_others_stay_as_they_are(spark):
    good = {i: _prose(i, 60) for i in range(5)}
    docs = _table(spark, good | {10: "buy now " * 40, 11: "too short", 12: "", 13: None}, repeat=(3,))
    got = corpus_pipeline.keep_good(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter(got.collect()) == Counter(docs.where("doc_id < 5").collect())


def test_one_of_similar_documents_stays(spark):
    base = _prose(1, 120).split()
    near = {i: " ".join([*base[: i * 9], "changed", *base[i * 9 + 1 :]]) for i in range(2, 6)}
    docs = _table(spark, near | {20: near[3], 21: _prose(2, 120), 22: "", 23: None}, repeat=(2, 21))
    got = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [2, 21, 22]  # a null text is an empty one, a repeated row a copy


def test_sources_are_mixed_by_repeating_or_leaving_out_documents(spark):
    texts = {i: _prose(i, 50 if i % 2 else 100) for i in range(40)}
    docs = _table(spark, texts | {40: None})
    got = corpus_pipeline.mix(spark, docs, "")
    assert got.columns == docs.columns
    times, words = Counter(r.doc_id for r in got.collect()), Counter()
    for i, n in times.items():
        assert n <= 3 and i in texts
        words[i % 2] += n * len(texts[i].split())
    assert words[0] == pytest.approx(1000, abs=50) and words[1] == pytest.approx(2000, abs=50)


def test_texts_become_token_ids(spark):
    docs = _table(spark, {1: "Some words, and more.", 2: "", 3: None}, repeat=(1,))
    got = {r.doc_id: r for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert all(r.n_tokens == len(r.ids) and r.size == "large" for r in got.values())
    assert [got[i].n_tokens > 0 for i in (1, 2, 3)] == [True, False, False]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, name, stage):
    docs = _table(spark, {1: "x"}).limit(0)
    got = stage(spark, docs, "")
    assert got.count() == 0 and (name == "token_ids" or got.columns == docs.columns)


def test_all_stages_together(spark, tmp_path):
    shared = _prose(99, 80)
    texts = {i: f"{_prose(i, 80)} {shared if i in (3, 7) else ''} {_prose(i + 50, 80)}" for i in range(12)}
    _table(spark, texts | {20: texts[0], 21: None, 22: "spam " * 90}).write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} <= set(range(12)) and all(r.n_tokens == len(r.ids) > 0 for r in got)
