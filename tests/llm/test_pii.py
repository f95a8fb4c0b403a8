"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from hashlib import sha256
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from costloom.llm import queries
from costloom.llm.pii.detection import (
    find_personal_data,
    label_by_patterns,
    redact_personal_data,
    train_tagger,
)
from costloom.llm.pii.network import Network
from costloom.llm.pii.patterns import KINDS, find_pattern_spans
from costloom.llm.pii.tagger import tags_to_spans
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    get_physical_plan,
    generate_prose,
    collect_records,
    table,
    with_conflicting_columns,
)
from tests.support import read_stored_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MISSED_BY_PATTERNS = [
    ("phone", "(415) 555-0132"),
    ("phone", "202-555-0178"),
    ("email", "mara [at] example [dot] com"),
    ("email", "jon.doe(at)example.org"),
    ("card", "4111.1111.1111.1111"),
    ("ip", "198[.]51[.]100[.]23"),
]


def reference_spans(text: str) -> list[tuple]:
    def is_valid_match(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_sum = sum(
            int(char)
            for n, digit in enumerate(digits[::-1])
            for char in str(digit * (1 + n % 2))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        return {
            "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }.get(kind, True)

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


def make_small_network() -> Network:
    rng = np.random.default_rng(9)
    return Network(
        *(
            weights + rng.normal(0, 0.4, weights.shape)
            for weights in Network.initial(np.arange(5), 1, 3, 2, 0)
        )
    )


@pytest.fixture(scope="module")
def tagger(spark):
    docs = [
        (
            n,
            f"{generate_prose(n, 30)} user{n}@example.com {generate_prose(-n, 30)}",
            None,
        )
        for n in range(100)
    ]
    return train_tagger(
        label_by_patterns(
            table(spark, DOCUMENTS_SCHEMA, [*docs, (None, None, None), (1, "", None)])
        )
    )


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._+- (7é",
                "a@b.c",
                "1.2.3.4",
                "256",
                "0001",
                "4111111111111111",
                "+4420794",
            ]
        )
    )
)
def test_pattern_spans_match_reference(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_spans("".join(fragments))


def test_long_non_matching_input_avoids_catastrophic_backtracking():
    assert (
        find_pattern_spans(
            "a" * 300_000 + " @ " + "7" * 300_000 + ".1.1.1 +1" + "." * 300_000
        )
        == []
    )


def test_gradient_matches_finite_differences():
    network = make_small_network()
    symbols = np.array([[0, 1, 2, 3, 4], [4, 4, 0, 2, 1]]).T
    tags = np.array([[0, 1, 2, 2, 0], [2, 0, 0, 1, 1]]).T
    for weights, gradients in zip(network, network.loss_and_gradient(symbols, tags)[1]):
        for index in np.ndindex(weights.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                weights[index] += delta
                losses.append(network.loss_and_gradient(symbols, tags)[0])
            assert gradients[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-5
            )


def test_decode_returns_most_likely_tag_sequence():
    network = make_small_network()
    paths = np.array(list(np.ndindex(3, 3, 3, 3)))
    for symbols in np.random.default_rng(10).integers(5, size=(8, 4, 1)):
        network.bias[0] += 0.3
        losses = np.array(
            [network.loss_and_gradient(symbols, path[:, None])[0] for path in paths]
        )
        assert np.exp(-losses).sum() == pytest.approx(1)
        assert network.decode(symbols)[:, 0].tolist() == paths[losses.argmin()].tolist()


def test_span_kind_uses_majority_vote_when_windows_disagree():
    tags = np.array([0, 3, 4, 8, 8, 8, 1, 2, 0, 6], np.uint8)
    assert tags_to_spans(tags) == [("phone", 1, 6), ("email", 6, 8), ("card", 9, 10)]


def test_detects_unseen_formats_across_window_boundaries(tagger):
    cases = [
        (
            f"{generate_prose(1000 + start, 200)[: start - 1]} {value} {generate_prose(start, 20)}",
            (kind, start, start + len(value)),
        )
        for kind, value in MISSED_BY_PATTERNS
        for start in range(350, 400)
    ]
    predicted_spans = tagger.spans([text for text, _ in cases])
    assert (
        np.mean([span in spans for (_, span), spans in zip(cases, predicted_spans)])
        >= 0.9
    )


def test_redacts_all_spans_and_preserves_clean_null_and_empty_texts(spark, tagger):
    clean_text = "On 2024-03-15 version 2.0 cost $1,250.00, see order 4111111111111112 or ask @desk."
    long_text = generate_prose(1, 50_000)
    cases = {
        "\U0001f600 a.b@example.com, 203.0.113.9 and +1 (202) 555-0178.": "\U0001f600 [EMAIL], [IP] and [PHONE].",
        "Pay 4111111111111111@example.com now": "Pay [EMAIL] now",
        f"{long_text} (415) 555-0132 or 4111 1111 1111 1111": f"{long_text} [PHONE] or [CARD]",
        **{
            text: text
            for text in (
                None,
                "",
                clean_text,
                *(generate_prose(n) for n in range(2000, 2100)),
            )
        },
    }
    input_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [(None, text, text) for text in cases] * 2)
    )
    redacted_df = redact_personal_data(input_df, tagger)
    assert redacted_df.columns == input_df.columns
    assert "Exchange" not in get_physical_plan(redacted_df)
    assert [row["text"] for row in collect_records(redacted_df)] == list(
        cases.values()
    ) * 2
    spans = collect_records(
        find_personal_data(input_df.withColumnRenamed("key", "spans"), tagger)
    )[2]["spans"]
    assert [
        (span["kind"], span["start"] - len(long_text), span["learned"])
        for span in spans
    ] == [
        ("card", 19, False),
        ("phone", 1, True),
    ]


def test_personal_data_report_query_matches_reference(spark, sample_dir):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_records(queries.personal_data_report(spark, sample_dir))
    }
    docs = read_stored_rows(sample_dir, "documents")
    assert len(results_by_id) == len(docs)
    for doc in docs:
        row, spans = results_by_id[doc["doc_id"]], [
            ":".join(map(str, span)) for span in reference_spans(doc["text"])
        ]
        assert row["base_sha256"] == sha256(",".join(spans).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span.startswith(kind) for span in spans) for kind in KINDS
        ]
        assert set(spans) <= set(row["spans"].split(","))
        assert row["spans"] == "" or re.search("[0-9@]", doc["text"])


def test_training_needs_only_one_python_worker_per_task(spark):
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, f"{generate_prose(n, 30)} user{n}@example.com", None) for n in range(20)],
    )
    with patch.object(
        type(docs_df), "toArrow", autospec=True, side_effect=type(docs_df).toArrow
    ) as mock_to_arrow:
        train_tagger(label_by_patterns(docs_df), steps=1)
    final_plan = get_physical_plan(mock_to_arrow.call_args.args[0]).partition(
        "Initial Plan"
    )[0]
    assert (
        max(stage.count("ArrowEvalPython") for stage in final_plan.split("Exchange"))
        == 1
    )


def test_training_handles_empty_input_and_malformed_labels(spark):
    schema = "doc_id bigint, text string, spans array<struct<kind: string, start: int, end: int>>"
    malformed_rows = [
        (
            1,
            "short",
            [None, ("name", 0, 2), ("ip", None, 2), ("ip", 3, 1), ("ip", -4, 99)],
        ),
        (2, "x", None),
    ]
    for rows in ([], malformed_rows):
        tagger = train_tagger(table(spark, schema, rows), steps=2)
        assert (
            find_personal_data(table(spark, DOCUMENTS_SCHEMA, []), tagger).collect()
            == []
        )
