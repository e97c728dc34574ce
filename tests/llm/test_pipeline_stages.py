"""What each stage of the corpus pipeline does to a small table whose outcome is known."""

import random
from collections import Counter

import pytest

import corpus_pipeline

WORDS = "north river stone market window bridge garden letter summer engine copper saddle winter basket candle meadow".split()
SHARED = "this line stands in several documents"
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars int"


def table(spark, texts):
    """Made-up documents of two sources; every tenth belongs to the small one."""
    rows = [(i, t, "en", "small" if i % 10 == 0 else "large", None if t is None else len(t)) for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    return {i: " ".join(rng.choices(WORDS, k=60)) for i in range(40)}


def test_shared_lines_go_and_lengths_follow(spark, texts):
    docs = table(spark, {i: f"{t}\n{SHARED}" if i < 5 else t for i, t in texts.items()} | {50: None, 51: ""})
    found = corpus_pipeline.unique_lines(spark, docs, "")
    assert found.columns == docs.columns
    rows = {r.doc_id: r for r in found.collect()}
    assert {i: r.text for i, r in rows.items()} == texts | {4: f"{texts[4]}\n{SHARED}", 50: "", 51: ""}
    assert all(r.n_chars == len(r.text) and r.source == ("small" if i % 10 == 0 else "large") for i, r in rows.items())


def test_one_of_each_group_of_copies_stays(spark, texts):
    copies = {100 + i: texts[i].upper() for i in range(6)} | {200: texts[3]}
    docs = table(spark, texts | copies)
    found = corpus_pipeline.distinct_documents(spark, docs, "")
    assert found.columns == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == texts and found.count() == len(texts)


def test_every_document_is_mixed_in_and_small_sources_repeat(spark, texts):
    docs = table(spark, texts)
    found = corpus_pipeline.weighted_sources(spark, docs, "")
    assert found.columns == docs.columns
    rows = found.collect()
    times = Counter(r.doc_id for r in rows)
    assert set(times) == set(texts) and all(r.text == texts[r.doc_id] for r in rows)
    assert all(n == 1 for i, n in times.items() if i % 10)


def test_packed_pieces_cover_every_document(spark, texts):
    found = corpus_pipeline.packed_tokens(spark, table(spark, texts | {50: None}), "").collect()
    assert {r.doc_id for r in found} == {*texts, 50}
    filled = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 1024 and sum(filled.values()) == sum(r.length for r in found)
    assert len(filled) <= 1.1 * sum(filled.values()) / 1024 + 1
