import math
import re
from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest

from costloom.llm import queries
from costloom.llm.mixing import mix_sources
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_records,
    uses_python_udf,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset, settings, read_stored_rows


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(
    sizes: dict, weights: dict, share: float, max_copies: float
) -> dict:
    """Allocate the budget by weight, repeatedly capping sources and redistributing the remainder."""
    capped = {}
    while True:
        remaining_budget = share * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_copies * sizes[source]
            for source in uncapped_weights
            if targets[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_mix_meets_targets(
    docs: list[tuple], sampled_words: Counter, targets: dict
) -> None:
    sizes = defaultdict(list)
    for _, text, source in docs:
        sizes[source].append(count_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    expected = reference_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}, weights, 1.5, 2
    )
    assert targets == pytest.approx(expected)
    for source, target in expected.items():
        assert abs(sampled_words[source] - target) <= max(sizes[source])


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = Random(6)
    sources = ["hot"] * 4 + ["B", "a", "\uffee", "\U0001f600", "", None]
    rows = [
        (doc_id, "w " * int(rng.paretovariate(2) * 10), rng.choice(sources))
        for doc_id in range(1500)
    ]
    edge_cases = [
        (-1, None, "a"),
        (-2, "", "void"),
        (None, "a\u00a0b\x0bc", "B"),
        (-3, "long " * 3000, "hot"),
    ]
    return rows + edge_cases + rows[:3]


def test_mix_meets_targets_and_is_independent_of_partitioning(spark, docs):
    input_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, docs))
    mix = mix_sources(input_df, (5, 2, 1), 1.5, 2)
    assert mix.documents.columns == input_df.columns
    assert not uses_python_udf(mix.documents)
    output_rows = to_multiset(mix.documents, "doc_id", "text", "source", "copies")
    draws = collect_records(mix.draws)
    sampled_words = Counter()
    for (_, text, source, passthrough_value), count in output_rows.items():
        sampled_words[source] += count_words(text) * count
        assert passthrough_value == "mine"
    assert_mix_meets_targets(
        docs, sampled_words, {row["source"]: row["target"] for row in draws}
    )
    counts = Counter(doc_id for doc_id, *_ in output_rows.elements())
    expected_counts = Counter()
    for row in draws:
        sampling_rate = row["target"] / row["source_size"] if row["source_size"] else 0
        assert math.floor(sampling_rate) <= row["copies"] <= math.ceil(sampling_rate)
        expected_counts[row["doc_id"]] += row["copies"] * row["repeats"]
    assert counts == expected_counts

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repartitioned_mix = mix_sources(
            table(spark, DOCUMENTS_SCHEMA, docs[::-1]).repartition(5), (5, 2, 1), 1.5, 2
        )
        assert to_multiset(repartitioned_mix.documents, "doc_id") == {
            (doc_id,): count for doc_id, count in counts.items()
        }


def test_named_weights_downsample_sources_and_seed_determines_sample(spark):
    input_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, "two words", ["kept", None, "unnamed"][n % 3]) for n in range(300)],
    )
    first_sample, second_sample = (
        to_multiset(
            mix_sources(input_df, {"kept": 3, None: 1}, 0.2, seed=seed).documents,
            "source",
            "doc_id",
        )
        for seed in (1, 2)
    )
    assert first_sample != second_sample
    for sample in (first_sample, second_sample):
        assert Counter(source for source, _ in sample.elements()) == {
            "kept": 45,
            None: 15,
        }


def test_source_mix_query_meets_targets_on_sample_corpus(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    results = collect_records(queries.source_mix(spark, sample_dir))
    sampled_words = Counter()
    assert sorted((row["doc_id"], row["size"]) for row in results) == sorted(
        (doc_id, count_words(text)) for doc_id, text, _ in docs
    )
    for row in results:
        sampled_words[row["source"]] += row["taken"]
        assert row["taken"] <= 2 * row["size"]
    assert_mix_meets_targets(
        docs, sampled_words, {row["source"]: row["target"] for row in results}
    )


def test_source_mix_query_reports_and_caps_each_duplicate_row_separately(
    spark, tmp_path
):
    docs = [(1, "two words", None)] * 3 + [(n, "two words", None) for n in range(2, 20)]
    table(spark, DOCUMENTS_SCHEMA, docs).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = collect_records(queries.source_mix(spark, str(tmp_path)))
    assert sorted(row["doc_id"] for row in results) == [doc_id for doc_id, _, _ in docs]
    assert all(
        row["source_size"] == 2 * len(docs) and row["taken"] in (2, 4)
        for row in results
    )


def test_source_with_heavily_duplicated_row_stays_within_one_document_of_target(
    spark, tmp_path
):
    docs = [(None, "two words", "a")] * 300 + [
        (n, "w " * (1 + n % 3), "a") for n in range(600)
    ]
    table(spark, DOCUMENTS_SCHEMA, docs).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = collect_records(queries.source_mix(spark, str(tmp_path)))
    assert abs(sum(row["taken"] for row in results) - 2700) <= 3
    assert Counter(row["copies"] for row in results if row["doc_id"] is None) == {
        1: 150,
        2: 150,
    }


@pytest.mark.parametrize("share", [0.25, 1.5])
def test_sampling_duplicates_preserves_extra_columns_and_is_independent_of_partitioning(
    spark, share
):
    docs = [(None, "two words", None, max(n, 50)) for n in range(100)]
    schema = f"{DOCUMENTS_SCHEMA}, page int"
    page_counts = to_multiset(
        mix_sources(table(spark, schema, docs), [1], share).documents, "page"
    )
    assert page_counts.total() == 100 * share
    assert {page_counts[(page,)] for page in range(51, 100)} == {
        math.floor(share),
        math.ceil(share),
    }
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            to_multiset(
                mix_sources(
                    table(spark, schema, docs[::-1]).repartition(5), [1], share
                ).documents,
                "page",
            )
            == page_counts
        )


def test_empty_input_returns_empty_mix_and_invalid_weights_raise(spark):
    empty_df = table(spark, DOCUMENTS_SCHEMA, [])
    assert mix_sources(empty_df, [1]).documents.collect() == []
    for weights in ([], [-1], {"a": math.nan}):
        with pytest.raises(ValueError):
            mix_sources(empty_df, weights)
