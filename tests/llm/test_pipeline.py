"""End-to-end tests for the corpus pipeline. The corpus is synthetic, including its PII and corrupted texts."""

from collections import Counter

import pytest

import corpus_pipeline
from costloom.llm import recipe
from costloom.llm.tokenizer import Tokenizer
from tests.llm.support import (
    generate_junk_text,
    generate_prose,
    collect_records,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import validate_and_collect_pieces

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

CLEAN_DOCS = {n: generate_prose(n, 100 + 5 * n) for n in range(200)}
INJECTED_DOCS = {
    **{n: generate_junk_text(n) for n in range(300, 340)},
    340: None,
    341: "",
    400: CLEAN_DOCS[5],
    401: CLEAN_DOCS[199] + " Ka.",
    500: f"{generate_prose(500, 300)} Write to kim.lee@example.org or call (415) 555-0132 soon. {generate_prose(501, 300)}",
    600: generate_prose(600, 6000),
    None: generate_prose(700, 400),
}


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> list[list[dict]]:
    """Run the pipeline and return each stage's input rows, followed by the final output."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, ["web", "books", None][(doc_id or 0) % 3], None)
        for doc_id, text in (CLEAN_DOCS | INJECTED_DOCS).items()
    ]
    with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [*rows, rows[9]])
    ).write.parquet(str(corpus_dir / "documents.parquet"))
    table(spark, LABELS_SCHEMA, [(n, 1, 0) for n in range(0, 200, 2)]).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    snapshots = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: snapshots.append(
            collect_records(docs)
        ) or stage(spark, docs, sf_dir)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        snapshots.append(collect_records(corpus_pipeline.run(spark, str(corpus_dir))))
    return snapshots


def count_doc_ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_all_stages_except_last_preserve_columns(stages):
    assert len({tuple(rows[0]) for rows in stages[:-1]}) == 1


def test_quality_filter_drops_only_junk_and_empty_texts(stages):
    assert count_doc_ids(stages[0]) - count_doc_ids(stages[1]) == Counter(
        range(300, 342)
    )


def test_deduplication_drops_exact_duplicates_near_duplicates_and_repeated_rows(stages):
    assert count_doc_ids(stages[1]) - count_doc_ids(stages[2]) == Counter([9, 400, 401])


def test_redaction_changes_only_text_with_personal_data(stages):
    before, after = (
        {row["doc_id"]: row["text"] for row in rows} for rows in stages[2:4]
    )
    redacted = (
        before[500]
        .replace("kim.lee@example.org", "[EMAIL]")
        .replace("(415) 555-0132", "[PHONE]")
    )
    assert after == before | {500: redacted}
    assert all(row["n_chars"] == len(row["text"]) for row in stages[3])


def test_mixing_upsamples_by_50_percent_with_at_most_two_copies_per_document(stages):
    before, after = (
        sum(len(row["text"].split()) for row in rows) for rows in stages[3:5]
    )
    assert after == pytest.approx(1.5 * before, rel=0.04)
    assert max(count_doc_ids(stages[4]).values()) == 2


def test_packed_sequences_contain_every_copy_of_mixed_documents(stages):
    tokenizer = Tokenizer.from_file()
    max_length = max(recipe.SEQUENCE_LENGTHS)
    expected = Counter()
    encode = tokenizer.encoding().encode_ordinary
    for row in stages[4]:
        tokens = (*encode(row["text"]), tokenizer.end_of_text)
        expected.update(
            (row["doc_id"], start, tokens[start : start + max_length])
            for start in range(0, len(tokens), max_length)
        )
    assert validate_and_collect_pieces(stages[5], recipe.SEQUENCE_LENGTHS) == expected


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("labels", LABELS_SCHEMA)):
        table(spark, schema, []).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
