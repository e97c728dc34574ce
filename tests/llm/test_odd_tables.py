"""Repeated rows, clashing column names and empty tables, for the operators that judge each document."""

import random

import pytest

from staysense.llm import queries

WORDS = "north river stone market window bridge garden letter summer engine copper saddle".split()
#: The extra columns have names that the operators use themselves.
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars int, kept boolean, word string, line bigint, `row` string"
OPERATORS = [
    queries.document_quality,
    queries.document_languages,
    queries.document_likelihoods,
    queries.personal_data_spans,
    queries.packed_sequences,
    queries.mixed_sources,
]


def folder(spark, path, rows):
    spark.createDataFrame([(i, t, "en", "web", 1, None, "x", 5, "y") for i, t in rows], COLUMNS).repartition(2).write.parquet(f"{path}/documents.parquet")
    return str(path)


@pytest.mark.parametrize("query", OPERATORS)
def test_repeated_rows_are_all_kept(spark, tmp_path, query):
    rng = random.Random(2)
    # The address is made up for the test.
    rows = [(i, " ".join(rng.choices(WORDS, k=70)) + f" a{i}@example.org") for i in range(12)] + [(20, None), (21, "")]
    found = query(spark, folder(spark, tmp_path, rows + rows[:5] + rows[-1:])).collect()
    assert sorted(r.doc_id for r in found) == sorted(i for i, _ in rows + rows[:5] + rows[-1:])
    if query in OPERATORS[:4]:
        # Repeated rows get the same result.
        assert len({tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in found}) == len(rows)


@pytest.mark.parametrize("query", OPERATORS)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, folder(spark, tmp_path, [])).count() == 0
