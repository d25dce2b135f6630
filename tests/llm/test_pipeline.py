"""End-to-end tests for the five-stage corpus pipeline. The password is fake test data."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tabforge.frames import create_local_df
from tabforge.llm.queries import WORD_BPE_FILE
from tabforge.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

QUESTION = generate_text(500, 25)


@pytest.fixture
def data(spark, folder):
    benchmark_df = create_local_df(
        spark, [(1, QUESTION), (2, None)], "item_id bigint, text string"
    )
    (folder / "benchmark.parquet").write_table(benchmark_df)
    return folder


def test_each_stage_affects_expected_rows_and_preserves_clean_documents(spark, data):
    clean_rows = [
        (i, generate_text(i, 200, lang), lang)
        for i, lang in enumerate(["en", "de", "fr"] * 4)
    ]
    dirty_rows = [
        (20, "Совсем другой язык и другое письмо", None),
        (21, clean_rows[0][1].upper().replace(" ", "  ")),
        (22, f"{generate_text(22, 100)} {QUESTION}"),
        (23, f"{generate_text(23, 100)} password=hunter2hunter2"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*clean_rows, *dirty_rows, *EDGE_CASE_ROWS[:4], *EDGE_CASE_ROWS[6:]]
        )
    )
    affected_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = (data / name).write_table(stage(spark, docs_df, data.path))
        assert output_df.dtypes == docs_df.dtypes
        affected_ids.append(
            {row.doc_id for row in docs_df.exceptAll(output_df).collect()}
        )
        docs_df = output_df
    assert affected_ids == [{20, 901, 902, 903, 904, None}, {21, 908}, {22}, {23}]
    assert (
        docs_df.filter("doc_id = 23").first().text
        == f"{generate_text(23, 100)} [REDACTED]"
    )

    reference_tokenizer = Tokenizer.from_file(vocabulary_path(WORD_BPE_FILE))
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data.path).select(
        "doc_id", "ids"
    )
    expected = [
        (row.doc_id, reference_tokenizer.encode(row.text).ids)
        for row in docs_df.collect()
    ]
    assert sort_rows(encoded_df.collect()) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)] * 2])
def test_empty_or_all_null_input_returns_empty_result(spark, data, rows):
    (data / "documents.parquet").write_table(create_documents_df(spark, rows))
    result_df = corpus_pipeline.run(spark, data.path)
    assert result_df.isEmpty() and result_df.columns[:2] == ["doc_id", "n_tokens"]


def test_pipeline_retains_most_documents_and_removes_duplicates(
    spark, tables, delivered
):
    retained_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, tables).select("doc_id").collect()
    ]
    assert (
        len({delivered[doc_id]["text"] for doc_id in retained_ids})
        == len(retained_ids)
        > 0.8 * len(delivered)
    )
