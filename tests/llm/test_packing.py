from collections import Counter, defaultdict
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from costloom.llm import queries, recipe
from costloom.llm.packing import pack_best_fit, pack_documents
from costloom.llm.tokenizer import Tokenizer
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_prose,
    collect_records,
    table,
    with_conflicting_columns,
)
from tests.support import read_stored_rows

BYTE_TOKENIZER = Tokenizer({bytes([value]): value for value in range(256)})


def validate_and_collect_pieces(sequences: list[dict], capacities) -> Counter:
    """Check that each sequence uses the smallest capacity that fits and return all (doc_id, start, tokens) pieces."""
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    pieces = Counter()
    for sequence in sequences:
        tokens, offset = sequence["token_ids"], 0
        assert len(tokens) == sequence["n_tokens"] == sum(sequence["lengths"])
        assert sequence["capacity"] == min(
            capacity for capacity in capacities if capacity >= len(tokens)
        )
        for doc_id, start, length in zip(
            sequence["doc_ids"], sequence["starts"], sequence["lengths"], strict=True
        ):
            pieces[doc_id, start, tuple(tokens[offset : offset + length])] += 1
            offset += length
    return pieces


def test_item_is_placed_in_best_fitting_bin():
    assert pack_best_fit([12, 10, 9, 1], {20: 1}) == [(20, [0]), (20, [1, 2, 3])]


def test_costs_determine_new_bin_capacity():
    assert [capacity for capacity, _ in pack_best_fit([4] * 5, {4: 4, 8: 6})] == [
        8,
        8,
        4,
    ]
    assert [capacity for capacity, _ in pack_best_fit([4] * 5, {4: 4, 8: 9})] == [4] * 5


def test_bin_is_downsized_to_fit_contents():
    assert pack_best_fit([6, 6, 6], {6: 7, 10: 10}) == [(6, [0]), (6, [1]), (6, [2])]


@given(
    st.lists(st.integers(1, 32), max_size=80),
    st.lists(st.floats(0.1, 100), min_size=3, max_size=3),
)
def test_every_item_is_placed_once_and_no_bin_overflows(sizes, costs):
    bins = pack_best_fit(sizes, dict(zip((8, 20, 32), costs)))
    assert sorted(item for _, items in bins for item in items) == list(
        range(len(sizes))
    )
    assert all(
        0 < sum(sizes[item] for item in items) <= capacity for capacity, items in bins
    )


def test_packs_every_token_of_edge_case_rows_once_and_splits_only_long_texts(spark):
    docs = [(n, generate_prose(n, n % 30 + 1), None) for n in range(200)] + [
        (7, "again", None)
    ] * 100
    docs += [
        (None, "no id é", None),
        (-1, None, None),
        (-2, "", None),
        (-3, "x" * 50_000 + " " * 20_000, None),
    ]
    input_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, docs))
    sequences = collect_records(
        pack_documents(input_df, BYTE_TOKENIZER, (64, 128, 256), pool_tokens=20_000)
    )
    expected = Counter()
    for doc_id, text, _ in docs:
        tokens = (*(text or "").encode(), 256)
        expected.update(
            (doc_id, start, tokens[start : start + 256])
            for start in range(0, len(tokens), 256)
        )
    assert validate_and_collect_pieces(sequences, (64, 128, 256)) == expected


def test_packed_sequences_query_is_lossless_with_high_fill_ratio(spark, sample_dir):
    sequences = collect_records(queries.packed_sequences(spark, sample_dir))
    tokens_by_doc = defaultdict(list)
    for doc_id, _, tokens in sorted(
        validate_and_collect_pieces(sequences, recipe.SEQUENCE_LENGTHS).elements()
    ):
        tokens_by_doc[doc_id] += tokens
    tokenizer = Tokenizer.from_file()
    encode = tokenizer.encoding().encode_ordinary
    eot_token = tokenizer.end_of_text
    assert tokens_by_doc == {
        row["doc_id"]: [*encode(row["text"]), eot_token]
        for row in read_stored_rows(sample_dir, "documents")
    }
    assert sum(row["n_tokens"] for row in sequences) > 0.98 * sum(
        row["capacity"] for row in sequences
    )
    assert len({row["capacity"] for row in sequences}) > 1


def test_packs_entire_pool_then_emits_small_batches_and_releases_memory(spark):
    docs_df = table(spark, DOCUMENTS_SCHEMA, [])
    with patch.object(type(docs_df), "mapInArrow") as mock_map_in_arrow:
        pack_documents(docs_df, BYTE_TOKENIZER, [4096])
    pack_partition = mock_map_in_arrow.call_args.args[0]
    # A sequence is full only if it pairs a text from the first half of the batch with one from the second.
    input_batch = pa.record_batch(
        {"doc_id": range(1800), "text": [" ab" * 1000] * 900 + [" c" * 547] * 900}
    )
    with patch.object(pa, "default_memory_pool") as mock_memory_pool:
        batches = list(pack_partition([input_batch]))
    assert pa.Table.from_batches(batches)["n_tokens"].to_pylist() == [4096] * 900
    assert max(batch.nbytes for batch in batches) < 2 << 20
    mock_memory_pool().release_unused.assert_called_once()


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(
            table(spark, DOCUMENTS_SCHEMA, []), BYTE_TOKENIZER, [8]
        ).collect()
        == []
    )
