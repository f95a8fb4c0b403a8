import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from costloom.llm import queries
from costloom.llm.quality import (
    filter_by_quality,
    extract_corpus_features,
    train_quality_model,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_junk_text,
    get_physical_plan,
    generate_prose,
    collect_records,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_stored_rows


def trained_on(spark, bad_documents: int, **options):
    """Train a model on 1,000 documents, some deliberately corrupted, with only 200 labelled positives."""
    docs = [
        (
            n,
            generate_junk_text(n) if n >= 1000 - bad_documents else generate_prose(n),
            None,
        )
        for n in range(1000)
    ]
    positives_df = table(
        spark, "doc_id int", [(n,) for n in [*range(200), 5, -1, 4000, None]]
    )
    input_df = with_conflicting_columns(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            [*docs, docs[0], (-1, None, None), (None, " ", None)],
        )
    )
    return train_quality_model(
        extract_corpus_features(input_df, positives_df), **options
    )


@pytest.mark.parametrize(
    "bad_documents, options", [(100, {}), (550, {"max_examples": 600})]
)
def test_model_estimates_prior_and_separates_unseen_junk_from_prose(
    spark, bad_documents, options
):
    model = trained_on(spark, bad_documents, **options)
    assert model.prior == pytest.approx(1 - bad_documents / 1000, abs=0.04)
    unseen_docs = [
        (n, generate_junk_text(n) if n % 2 else generate_prose(n), None)
        for n in range(5000, 5400)
    ]
    edge_cases = [
        (-2, None, None),
        (-4, "", None),
        (-6, " \n", None),
        (-8, generate_prose(1) + " $$$" * 100_000, None),
    ]
    input_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, unseen_docs + edge_cases)
    )
    filtered_df = filter_by_quality(input_df, model, 0.7)
    assert filtered_df.columns == input_df.columns
    assert "Exchange" not in get_physical_plan(filtered_df)
    ids = np.array([row["doc_id"] for row in collect_records(filtered_df)])
    assert ids.min() >= 5000
    assert np.sum(ids % 2 == 0) >= 194 and np.sum(ids % 2) <= 6


def test_quality_scores_query_is_accurate_on_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path
):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_records(queries.quality_scores(spark, sample_dir))
    }
    docs = read_stored_rows(sample_dir, "documents")
    labels = read_stored_rows(sample_dir, "labels")
    assert len(results_by_id) == len(docs)
    for doc_id, row in results_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    held_out = [label for label in labels if results_by_id[label["doc_id"]]["held_out"]]
    for quality in (0, 1):
        predictions = [
            results_by_id[label["doc_id"]]["predicted"]
            for label in held_out
            if label["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    modified_docs = [doc | {"lang": "xx", "source": "other"} for doc in docs[::-1]]
    pq.write_table(pa.Table.from_pylist(modified_docs), tmp_path / "documents.parquet")
    assert {
        row["doc_id"]: row
        for row in collect_records(queries.quality_scores(spark, str(tmp_path)))
    } == results_by_id


def test_model_trained_without_positives_accepts_non_null_text(spark):
    empty_df = table(spark, DOCUMENTS_SCHEMA, [])
    model = train_quality_model(extract_corpus_features(empty_df, empty_df))
    scored_df = table(
        spark, DOCUMENTS_SCHEMA, [(1, generate_junk_text(1)), (2, None)]
    ).withColumn("score", model.score(F.col("text")))
    assert to_multiset(scored_df, "doc_id", "score") == {(1, 1.0): 1, (2, 0.0): 1}
