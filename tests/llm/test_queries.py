"""Tests for the full-table queries and the corpus pipeline on small and empty datasets."""

import random
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from colsight.llm import queries
from colsight.workspace import save
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support import (
    assert_rows,
    data_folder,
    collect_rows,
    run_selected_concurrently,
)

TABLES = ("documents", "labels", "pages", "embeddings")
COLUMNS = {
    "duplicate_documents": "doc_id fingerprint component_id",
    "document_quality": "doc_id held_out score predicted",
    "embedding_neighbors": "query_id rank vec_id score",
    "token_corpus": "doc_id start n_tokens ids_crc32",
    "packed_sequences": "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    "page_texts": "page_id url text n_chars",
    "duplicate_embeddings": "vec_id n_links component_id kept",
    "document_languages": "doc_id held_out lang_pred score",
    "source_mix": "doc_id size source_size target taken",
    "document_toxicity": "doc_id held_out score predicted",
}


def read(scale: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_folder(scale)) / f"{name}.parquet")


def fold_of(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(read("sf0.001", name).slice(0, 0), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_folder):
    return run_selected_concurrently(
        request, "whole", lambda name: getattr(queries, name)(spark, empty_folder)
    )


@pytest.mark.parametrize("whole", COLUMNS)
def test_queries_return_empty_results_for_empty_tables(empty_results, whole):
    result = empty_results[whole].result()
    assert (result.column_names, result.num_rows) == (COLUMNS[whole].split(), 0)


def test_pipeline_accepts_empty_corpus(spark, empty_folder):
    assert corpus_pipeline.run(spark, empty_folder).isEmpty()


@pytest.mark.parametrize(
    ("classify", "label", "folds", "fold"),
    [
        (queries.document_quality, "quality", 5, 0),
        (queries.document_toxicity, "toxic", 3, 1),
    ],
)
def test_held_out_labels_are_predicted_without_leakage(
    spark, tmp_path, classify, label, folds, fold
):
    labels = read("sf0.01", "labels").to_pylist()
    result = collect_rows(classify(spark, data_folder("sf0.01")))
    assert all(
        held_out == (fold_of(doc_id, folds) == fold) for doc_id, held_out, *_ in result
    )
    predictions = {
        doc_id: prediction for doc_id, held_out, _, prediction in result if held_out
    }
    is_correct = [
        row[label] == predictions[row["doc_id"]]
        for row in labels
        if row["doc_id"] in predictions
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)

    flipped_labels = [
        row | {label: row[label] ^ (row["doc_id"] in predictions)} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    reordered_docs = (
        read("sf0.01", "documents").select(["doc_id", "text"]).sort_by("text")
    )
    pq.write_table(reordered_docs, tmp_path / "documents.parquet")
    assert_rows(classify(spark, str(tmp_path)), result)


def test_each_stage_processes_previous_stage_output(spark):
    data_dir = data_folder("sf0.001")
    base_docs = read("sf0.001", "documents")
    labels = {
        row["doc_id"]: row["quality"] for row in read("sf0.001", "labels").to_pylist()
    }
    high_quality_doc = max(
        (row for row in base_docs.to_pylist() if labels.get(row["doc_id"])), key=str
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "12 34",
        high_quality_doc["text"] + " ",
        generate_prose(random.Random(0), 30_000),
    ]
    extra_rows = [{"doc_id": 1000 + n, "text": text} for n, text in enumerate(texts)]
    extra_rows += [high_quality_doc, high_quality_doc | {"doc_id": None}]
    table = pa.concat_tables(
        [base_docs, pa.Table.from_pylist(extra_rows, base_docs.schema)]
    )
    docs = with_conflicting_columns(spark.createDataFrame(table))
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = save(stage(spark, docs, data_dir))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))
        ]

    passed_language = set(ids_by_stage["language_id"])
    passed_quality = set(ids_by_stage["quality"])
    assert (
        not {1000, 1001, 1002, 1008} & passed_language and len(passed_language) >= 200
    )
    assert all(
        (doc_id in passed_quality) == labels[doc_id]
        for doc_id in labels.keys() & passed_language
    )
    assert {1009, None} <= passed_quality - set(ids_by_stage["near_dedup"])
    assert len(ids_by_stage["near_dedup"]) == len(set(ids_by_stage["near_dedup"]))
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["near_dedup"])
    assert len(ids_by_stage["mixing"]) > len(set(ids_by_stage["mixing"]))
    assert_rows(docs.filter("start = 0").select("doc_id"), zip(ids_by_stage["mixing"]))
