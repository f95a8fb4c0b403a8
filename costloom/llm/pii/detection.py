"""Train the PII tagger on a corpus, then detect and redact PII without a shuffle."""

from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.llm.pii.patterns import (
    KINDS,
    UNSURE,
    Span,
    coverage_mask,
    is_plausible_match,
    build_partial_labels,
    find_pattern_spans,
)
from costloom.llm.pii.tagger import Tagger
from costloom.llm.tables import collect_sample

_LABELS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct([*_LABELS_ARROW_TYPE.value_type, ("learned", pa.bool_())])
)
_LABELS_DDL = "array<struct<kind: string, start: int, end: int>>"
_FINDINGS_DDL = "array<struct<kind: string, start: int, end: int, learned: boolean>>"

EXCERPT_CHARS = 160
EXCERPTS_PER_DOCUMENT = 8
_CHARS_PER_BATCH = 1 << 21


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and the pattern-matched `spans`, as weak labels for an unannotated corpus.

    Text that resembles PII but matches no pattern is labelled `UNSURE` so it isn't used as a negative example.
    """

    @F.arrow_udf(_LABELS_DDL)
    def label_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [build_partial_labels(text.as_py() or "") for text in texts],
            _LABELS_ARROW_TYPE,
        )

    return docs.select("doc_id", "text", label_texts("text").alias("spans"))


def train_tagger(
    labelled_df: DataFrame,
    max_documents: int = 2000,
    steps: int = 900,
    augment_prob: float = 0.8,
    hidden_dim: int = 8,
    embed_dim: int = 7,
    seed: int = 0,
) -> Tagger:
    """Train on `doc_id`, `text` and `spans` (`kind`, `start`, `end`), annotated by hand or by `label_by_patterns`.

    Samples at most `max_documents` documents. Executors extract up to `EXCERPTS_PER_DOCUMENT` short excerpts from
    each, around labelled spans and at random positions. Training windows are augmented with synthetic values with
    probability `augment_prob`, so the tagger learns formats and hard negatives missing from the labels. Training
    is deterministic for the same input rows.

    Excerpts with an `UNSURE` span are skipped. Spans that are null, incomplete, empty or of an unknown kind are
    ignored, and null texts are treated as empty. With no documents, the tagger trains on synthetic values only.
    """

    @F.arrow_udf(f"array<struct<text: string, spans: {_LABELS_DDL}>>")
    def extract_excerpts(texts: pa.Array, labels: pa.Array) -> pa.Array:
        excerpts = (
            _sample_excerpts(text.as_py() or "", spans.as_py() or [], seed)
            for text, spans in zip(texts, labels)
        )
        return pa.array(
            excerpts,
            pa.list_(pa.struct({"text": pa.string(), "spans": _LABELS_ARROW_TYPE})),
        )

    valid_spans = F.filter(
        "spans", lambda span: span.kind.isin(*KINDS, UNSURE) & (span.start < span.end)
    )
    excerpts_col = extract_excerpts("text", valid_spans).alias("excerpts")
    # Labelling and extracting in one task would start a second Python worker per core, which executors never release.
    sample = collect_sample(
        labelled_df, max_documents, ["doc_id", "text"], excerpts_col, apart=True
    )
    examples = [
        (excerpt["text"], [Span(**span) for span in excerpt["spans"]])
        for doc_excerpts in sample["excerpts"].to_pylist()
        for excerpt in doc_excerpts
    ]
    return Tagger.fit(examples, steps, augment_prob, hidden_dim, embed_dim, seed)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a `spans` column with the email addresses, IP addresses, card numbers and phone numbers in each `text`.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and a `learned` flag. All pattern matches
    are kept, even where different kinds overlap. The tagger also scans the full text. Its predictions are added,
    with `learned` set, if the patterns cover at most half of them and they pass validation for their kind, such
    as the Luhn check for card numbers. Spans are ordered by kind, then start.

    * Null and empty texts have no spans. Long texts are not truncated.
    * Each row's result depends only on its text, so null ids and duplicate rows are allowed.
    * Other columns pass through, but an existing `spans` column is replaced. An empty table produces no rows.
    """

    @F.arrow_udf(_FINDINGS_DDL)
    def detect_pii(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _detect_spans(texts, tagger)], _FINDINGS_ARROW_TYPE
        )

    return docs.withColumn("spans", detect_pii("text"))


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. Null texts and texts without PII are
    unchanged. No rows are dropped, and all other columns pass through.
    """

    @F.arrow_udf("string")
    def redact_pii(texts: pa.Array) -> pa.Array:
        redacted = (
            _redact_spans(text, spans) if spans else None
            for text, spans in _detect_spans(texts, tagger)
        )
        return pa.array(redacted, pa.string())

    return docs.withColumn("text", F.coalesce(redact_pii("text"), "text"))


def _detect_spans(texts: pa.Array, tagger: Tagger) -> Iterator[tuple[str, list[tuple]]]:
    for batch in _batch_texts(texts):
        for text, predicted in zip(batch, tagger.spans(batch)):
            matched = find_pattern_spans(text)
            spans = [(*span, False) for span in matched] + [
                (*span, True) for span in _filter_new_spans(text, predicted, matched)
            ]
            yield text, sorted(spans, key=lambda span: (KINDS.index(span[0]), span))


def _batch_texts(texts: pa.Array) -> Iterator[list[str]]:
    batch, num_chars = [], 0
    for text in texts:
        batch.append(text.as_py() or "")
        num_chars += len(batch[-1])
        if num_chars >= _CHARS_PER_BATCH:
            yield batch
            batch, num_chars = [], 0
    if batch:
        yield batch


def _filter_new_spans(
    text: str, predicted: list[Span], matched: list[Span]
) -> Iterator[Span]:
    """Yield the predicted spans that pass validation and are at most half covered by pattern matches."""
    covered = coverage_mask(matched, len(text))
    for kind, start, end in predicted:
        if 2 * sum(covered[start:end]) <= end - start and is_plausible_match(
            kind, text[start:end]
        ):
            yield Span(kind, start, end)


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _sample_excerpts(
    text: str, spans: list[dict], seed: int
) -> list[tuple[str, list[Span]]]:
    rng = Random(f"{seed} {len(text)}")
    centres = [
        span["start"]
        for span in rng.sample(spans, min(len(spans), EXCERPTS_PER_DOCUMENT // 2))
    ]
    centres += [rng.randint(0, len(text)) for _ in range(EXCERPTS_PER_DOCUMENT // 2)]
    excerpts = []
    for centre in centres:
        start = max(centre - EXCERPT_CHARS // 2, 0)
        end = min(start + EXCERPT_CHARS, len(text))
        clipped = (
            Span(
                span["kind"],
                max(span["start"], start) - start,
                min(span["end"], end) - start,
            )
            for span in spans
        )
        excerpts.append(
            (text[start:end], [span for span in clipped if span.start < span.end])
        )
    return [
        (excerpt, spans)
        for excerpt, spans in excerpts
        if all(span.kind != UNSURE for span in spans)
    ]
