import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    generate_labelled_corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.tables import frame, collect_rows

CORPUS = generate_labelled_corpus(500)
ORIGINAL_TEXT = generate_prose(random.Random(9), 12)
# Exact deduplication keeps 1001 over 1000; near-duplicate removal then keeps 1001 over 1002.
DUPLICATE_DOCS = [
    (1000, ORIGINAL_TEXT),
    (1001, ORIGINAL_TEXT),
    (1002, ORIGINAL_TEXT.replace(" ", "  ", 1)),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = create_documents_df(spark, [*(row[:2] for row in CORPUS), *DUPLICATE_DOCS])
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("test"),
        "n_chars": F.length("text").cast("long"),
    }
    docs.withColumns(metadata_columns).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels = frame(
        spark,
        "doc_id bigint, quality int, toxic int",
        [(row[0], *row[2:]) for row in CORPUS],
    )
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_packs_only_clean_deduplicated_documents_without_truncation(spark, tables):
    expected = {
        doc_id: text
        for doc_id, text, high_quality, toxic in CORPUS
        if high_quality and not toxic
    } | {1001: ORIGINAL_TEXT}
    token_counts = corpus_pipeline.run(spark, tables).groupBy("doc_id").sum("n_tokens")
    assert dict(collect_rows(token_counts)) == {
        doc_id: len(text.split()) for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_edge_cases_and_filters_do_not_modify_rows(
    spark, tables, name, rows
):
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, tables)
    output_rows = collect_rows(result)
    assert bool(output_rows) == bool(rows)
    if name != "packing":
        assert result.dtypes == docs.dtypes
        assert set(output_rows) <= set(collect_rows(docs))
