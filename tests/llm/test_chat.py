"""Tests for chat formatting. All chat turns are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from costloom.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    build_prefix_examples,
    compute_round_trip_digests,
)
from tests.event_log import logged_tasks
from tests.llm.support import (
    collect_records,
    uses_python_udf,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_stored_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def reference_digests(turns: list[tuple]) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, rows in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(rows))
        loss_text = "".join(
            text for _, _, role, text in sorted(rows) if role == "assistant"
        )
        full_digest, loss_digest = (
            sha256(content.encode()).hexdigest() for content in (full_text, loss_text)
        )
        digests[conv_id, len(rows), full_digest, len(loss_text), loss_digest] = 1
    return digests


def test_each_reply_is_the_only_loss_target_of_its_example(spark):
    roles = ["user", "assistant", "user", "assistant", "user"]
    turns = [
        (1, n, role, text)
        for n, (role, text) in enumerate(
            zip(roles, ["q", "\U0001f600</s>", "r", "b", "bye"])
        )
    ]
    examples = build_prefix_examples(table(spark, TURNS_SCHEMA, turns[::-1]))
    assert not uses_python_udf(examples)
    first, second, last = collect_records(examples.orderBy("n_turns"))
    assert first["text"] == (
        "<|im_start|>user<|im_sep|>q<|im_end|><|im_start|>assistant<|im_sep|>\U0001f600&#60;/s><|im_end|>"
    )
    assert second["text"].startswith(first["text"]) and last["text"].startswith(
        second["text"]
    )
    assert [
        (
            row["n_turns"],
            row["trainable"],
            row["is_whole"],
            row["text"][row["loss_start"] : row["loss_end"]],
        )
        for row in (first, second, last)
    ] == [
        (2, True, False, "\U0001f600&#60;/s>"),
        (4, True, False, "b"),
        (5, False, True, ""),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", ("<s>",))]
)
def test_adversarial_and_edge_case_conversations_round_trip(spark, template):
    rng = Random(8)
    fragments = [
        *template.control_strings,
        "&",
        "#",
        "&#",
        "&#60;",
        "&#38;",
        "/s>",
        "<",
        "[",
        "<|im_",
        "\n",
        "é",
        "\\E",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["user", "assistant", "assistant", "system", None, template.role_end]
    turns = [
        (n // 6, n, rng.choice(roles), generate_adversarial_text()) for n in range(1200)
    ]
    turns += [(-1, n, roles[n % 2], f"turn {n}") for n in range(301)]
    turns += [
        (None, 1, "assistant", None),
        (None, None, "user", "late"),
        (None, 1, "assistant", "tie"),
        turns[0],
    ]
    turns += [(-2, 0, "user", "unanswered"), (-3, 0, "assistant", "long " * 200_000)]
    examples = build_prefix_examples(
        with_conflicting_columns(table(spark, TURNS_SCHEMA, turns)),
        template,
        targets_per_row=4,
    )
    digests = compute_conversation_digests(examples, template)
    assert to_multiset(digests, *DIGEST_COLUMNS) == reference_digests(turns)
    assert digests.filter("conv_id = -1").first().n_examples == 151
    for row in collect_records(examples.filter(F.col("conv_id") >= 0)):
        assert [
            row["text"].count(control) for control in template.control_strings[:3]
        ] == [row["n_turns"]] * 3
        assert not any(control in row["text"] for control in template.reserved)


def test_sample_conversations_round_trip(spark, sample_dir):
    turns = [
        tuple(row.values()) for row in read_stored_rows(sample_dir, "conversations")
    ]
    assert to_multiset(
        compute_conversation_digests(
            build_prefix_examples(table(spark, TURNS_SCHEMA, turns))
        ),
        *DIGEST_COLUMNS,
    ) == reference_digests(turns)


def test_round_trip_reshuffles_only_long_conversations(spark, tmp_path):
    lengths = {**dict.fromkeys(range(1000), 4), -1: 100}
    turns = [
        (conv_id, n, ("user", "assistant")[n % 2], f"turn {n}")
        for conv_id in lengths
        for n in range(lengths[conv_id])
    ]
    turns_df = table(spark, TURNS_SCHEMA, turns)
    shuffle_read_counts = []
    for digests in (
        compute_round_trip_digests(turns_df),
        compute_conversation_digests(build_prefix_examples(turns_df)),
    ):
        with logged_tasks(spark, tmp_path) as tasks:
            assert to_multiset(digests, *DIGEST_COLUMNS) == reference_digests(turns)
        shuffle_read_counts.append(sum(task.received for task in tasks))
    assert shuffle_read_counts[1] - shuffle_read_counts[0] >= 1000


@pytest.mark.parametrize("turn_end", ["", "###", "&end", "<|im_start|>", "<|im"])
def test_rejects_template_vulnerable_to_delimiter_injection(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)


def test_empty_input_produces_no_examples(spark):
    assert (
        compute_conversation_digests(
            build_prefix_examples(table(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )
