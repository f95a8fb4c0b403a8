import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from costloom.llm import queries
from costloom.llm.bk_trees import build_trees, search_trees
from costloom.llm.simhash import drop_near_duplicates, build_shard_masks, simhash_groups
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_prose,
    collect_records,
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_stored_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        format(xxh64_intdigest(shingle.encode(), 42), "064b") for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_groups(docs: list[tuple], max_distance: int) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in docs]
    distinct_fingerprints = {value for _, value in fingerprints}
    edges = [
        (left, right)
        for left, right in combinations(distinct_fingerprints, 2)
        if (left ^ right).bit_count() <= max_distance
    ]
    component_ids = reference_connected_components(distinct_fingerprints, edges)
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(component_ids[value], doc_id)
    return Counter(
        (doc_id, f"{value:016x}", min_doc_ids.get(component_ids[value]))
        for doc_id, value in fingerprints
    )


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng, edited_words, texts = Random(3), generate_prose(0, 400).split(), []
    for _ in range(150):
        edited_words[rng.randrange(len(edited_words))] = f"edit{rng.random()}"
        texts.append(" ".join(edited_words))
    texts += (
        [generate_prose(seed) for seed in range(1, 60)]
        + [generate_prose(1)] * 40
        + [generate_prose(2).upper(), generate_prose(99, 70_000)]
    )
    texts += [
        None,
        "",
        " \t\x0b\r\n",
        "one",
        "ONE",
        "two words",
        "É a b c",
        "é a b c",
        "a\u00a0b\x1cc \U0001f600",
    ]
    rows = [
        (doc_id, text, None)
        for doc_id, text in zip(rng.sample(range(-50, 950), len(texts)), texts)
    ]
    return rows + [
        rows[0],
        rows[160],
        (None, generate_prose(3), None),
        (None, generate_prose(500), None),
        (None, generate_prose(500), None),
    ]


@given(
    st.sets(st.integers(0, 255) | st.integers(0, 2**64 - 1), min_size=1, max_size=60),
    st.integers(0, 64),
)
def test_bk_tree_radius_search_matches_brute_force(fingerprints, radius):
    values = np.array(list(fingerprints), np.uint64)
    parents = build_trees(values, np.array([len(values)]))
    edges = [
        (parent, int(value ^ values[parent]).bit_count())
        for value, parent in zip(values, parents)
    ]
    assert len(set(edges)) == len(edges)
    hits = search_trees(
        values, parents, values, np.zeros(len(values), np.int64), radius
    )
    matched_pairs = sorted(
        pair
        for probes, matches in hits
        for pair in zip(probes.tolist(), matches.tolist())
    )
    assert matched_pairs == sorted(
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if (left ^ right).bit_count() <= radius
    )


@given(
    st.sets(st.integers(0, 63), max_size=4),
    st.sampled_from([0, 10**4, 10**8, 10**11, 10**15]),
)
def test_similar_fingerprints_share_a_shard_at_every_corpus_size(
    flipped_bits, corpus_size
):
    assert any(
        sum(1 << bit for bit in flipped_bits) & mask == 0
        for mask in build_shard_masks(corpus_size, 4)
    )


@pytest.mark.parametrize(
    "max_distance, options", [(4, {}), (2, {"tree_nodes": 4, "broadcast_bytes": 0})]
)
def test_groups_match_brute_force(spark, docs, max_distance, options):
    groups_df = simhash_groups(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, docs)),
        4,
        max_distance,
        **options,
    )
    results = to_multiset(
        groups_df, "doc_id", "lpad(lower(hex(fingerprint)), 16, '0')", "component_id"
    )
    assert results == reference_groups(docs, max_distance)
    assert (
        len({value for _, value, _ in results})
        > len({component_id for _, _, component_id in results}) + 30
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, docs):
    input_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, docs))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    rows = collect_records(deduplicated_df)
    assert Counter(row["doc_id"] for row in rows) == Counter(
        {component_id for _, _, component_id in reference_groups(docs, 4)}
    )
    assert {(row["identity"], row["place"]) for row in rows} == {("mine", "mine")}


def test_simhash_duplicates_query_matches_reference(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    assert to_multiset(
        queries.simhash_duplicates(spark, sample_dir)
    ) == reference_groups(docs, 4)


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(table(spark, DOCUMENTS_SCHEMA, [])).collect() == []
