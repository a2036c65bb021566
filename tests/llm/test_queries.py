"""End-to-end tests for the corpus queries and pipeline. The injected texts are synthetic."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from martwright.llm import queries, statements
from martwright.storage.scratch import materialize
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from tests.llm.test_url_filter import CASES
from tests.support import assert_tables_equal, collect_row_counts, get_sample_folder

QUERY_SQL_PAIRS = [
    (queries.exact_duplicates, statements.EXACT_DUPLICATES_SQL),
    (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
    (queries.url_verdicts, statements.URL_VERDICTS_SQL),
]


def write_corpus(folder, docs=(), labels=(), pages=()):
    tables = {
        "documents": (docs, {"doc_id": pa.int64(), "text": pa.string()}),
        "labels": (labels, {"doc_id": pa.int64(), "toxic": pa.int32()}),
        "pages": (pages, {"page_id": pa.int64(), "url": pa.string()}),
    }
    for name, (rows, fields) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in rows], pa.schema(fields)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, tmp_path, tables, query, statement):
    urls = enumerate(case[0] for case in CASES)
    folder = (
        get_sample_folder("sf0.001")
        if tables == "sample"
        else write_corpus(tmp_path, make_edge_case_rows(), pages=urls)
    )
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    assert_tables_equal(
        query(spark, folder).toArrow(), connection.sql(statement).to_arrow_table()
    )


def test_toxicity_predictions_are_accurate_on_held_out_labels(spark):
    folder = get_sample_folder("sf0.1")
    rows = (
        queries.toxicity_scores(spark, folder)
        .join(queries.read_table(spark, folder, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        sum(row.predicted for row in held_out_rows)
        >= 0.9 * sum(row.toxic for row in held_out_rows)
        > 0
    )
    # About 5% of texts labelled toxic contain no abusive words. These are the only misclassifications allowed.
    assert {
        (row.toxic, row.score) for row in held_out_rows if row.predicted != row.toxic
    } <= {(1, 0.0)}


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(400) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    docs = [
        (doc_id, generate_text(doc_id, 20) + " zorp" * (doc_id in held_out_ids))
        for doc_id in range(400)
    ]
    folder = write_corpus(
        tmp_path, docs, [(doc_id, int(doc_id in held_out_ids)) for doc_id in range(400)]
    )
    assert collect_row_counts(queries.toxicity_scores(spark, folder), "score") == {
        (0.0,): 400
    }


def test_each_pipeline_stage_applies_its_transformation(
    spark, tmp_path, byte_tokenizers
):
    text = generate_text(7, 3000)
    pii_text = "Call +1 (212) 555-0142 on May 1, 2020"
    injected_rows = [
        (20, text),
        (21, f"{text}\n"),
        (22, f"{text} more"),
        (23, "you stupid idiot"),
        (24, pii_text),
    ]
    docs_df = create_documents_df(
        spark, [*make_edge_case_rows(), *injected_rows]
    ).selectExpr("*", "bigint(length(text)) AS n_chars")
    folder = write_corpus(tmp_path)
    expected_dtypes = docs_df.dtypes
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        rows_by_id = {
            row.doc_id: row
            for row in docs_df.filter("doc_id BETWEEN 20 AND 24").collect()
        }
        ids_by_stage.append(sorted(rows_by_id))
        assert docs_df.dtypes == expected_dtypes
    assert ids_by_stage == [[20, 21, 22, 24], [21, 22, 24], [21, 24], [21, 24]]
    assert (
        rows_by_id[21].text == f"{text}\n"
        and "555-0142" not in rows_by_id[24].text
        and rows_by_id[24].n_chars == len(rows_by_id[24].text)
    )

    pieces_df = corpus_pipeline.pack(spark, docs_df, folder)
    assert collect_row_counts(
        pieces_df.filter("piece = 0"), "doc_id"
    ) == collect_row_counts(docs_df, "doc_id")


def test_pipeline_handles_empty_corpus(spark, tmp_path, byte_tokenizers):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
