"""Mix sources to target weights by systematic sampling, using only DataFrame operations."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.llm.prefix_sums import prefix_sums
from costloom.operators.joins import join_lookup, union_by_name
from costloom.sources.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Expected copies are summed in fixed point, so that interval boundaries don't depend on summation order.
_FIXED_POINT = "decimal(20, 12)"
# Precision is low enough that Spark doesn't reduce the scale of a product or sum with expected copies.
_REPEATS = "decimal(14, 0)"
_POSITION = "decimal(32, 12)"
_OFFSET_STEPS = 10**12


@dataclass(frozen=True)
class Mix:
    """Result of mixing sources. `documents` is the sampled data, with the input's columns and one row per copy.

    `draws` holds the sampling details, with one row per distinct input row: `doc_id`, `source`, `size`, `repeats`
    (its occurrences in the input), `source_size`, `target` and `copies` (per occurrence). Occurrences that get
    one extra copy are counted in a second row.
    """

    documents: DataFrame
    draws: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_copies: float = 2.0,
    size: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Upsample or downsample each `source` to its weighted share of `fraction` times the total input size.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence cycled over the
    sources in code-point order, nulls last. Each target is capped at `max_copies` times its source's size, and the
    excess is redistributed by weight. `size` defaults to the word count.

    Each document's expected copy count is target / source size. These are accumulated per source from one random
    offset, and a document is emitted once for every integer its interval crosses, so its copy count is within one
    of the expected value. Documents are processed in size order, which keeps each source's word count within one
    document of its target. The same rows and seed produce the same mix under any partitioning.

    * Null is treated as a separate source, and a null id as a regular id.
    * Null and empty texts have size 0 and are sampled normally. A source of size 0 contributes nothing.
    * Duplicates (same id, source and text) all count, each with its own interval. Size ties are broken by a hash.
    * Long texts count in full, other columns pass through, and empty input returns an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(
        0 <= value < math.inf for value in (*weight_values, fraction, max_copies)
    ):
        raise ValueError(
            "weights, share and max_copies must be given, finite and not negative"
        )
    size = F.regexp_count("text", F.lit(WORD_PATTERN)) if size is None else size
    doc_key = F.struct(
        "doc_id", "source", F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot")
    )
    doc_stats = materialize(
        docs.select(
            doc_key.alias("identity"), F.zeroifnull(size).cast("bigint").alias("size")
        )
        .groupBy("identity")
        .agg(F.max("size").alias("size"), F.count("*").alias("repeats"))
        .selectExpr("identity.*", "size", "repeats", "size * repeats AS mass"),
        total="coalesce(sum(mass), 0)",
        repeated="count_if(repeats > 1)",
    )
    sources = _with_source_weights(
        doc_stats.rows.groupBy("source").agg(F.sum("mass").alias("source_size")),
        weights,
    )
    targets = _compute_source_targets(
        sources, fraction * doc_stats.tallies["total"], max_copies
    )

    # Wrap the join key in a struct so that null sources match.
    keyed_columns = ("*", "struct(source) AS source_key")
    sampling_rates = join_lookup(
        doc_stats.rows.selectExpr(*keyed_columns),
        targets.selectExpr(*keyed_columns).drop("source"),
        ["source_key"],
    )
    sampling_rates = sampling_rates.drop("source_key").withColumn(
        "stretch", F.col("expected") * F.col("repeats").cast(_REPEATS)
    )
    cumulative_df, _ = prefix_sums(
        sampling_rates, ["size", "lot", "doc_id"], ["source"], before="stretch"
    )
    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    )
    interval_start = F.col("before").cast(_POSITION) + offset.cast(_FIXED_POINT)
    total_copies = (
        F.floor(interval_start + F.col("stretch")) - F.floor(interval_start)
    ).cast("bigint")
    # Every occurrence of a row gets `copies` copies, and `extra` of them get one more.
    allocations = cumulative_df.withColumn("crossed", total_copies).selectExpr(
        "*", "int(crossed div repeats) AS copies", "crossed % repeats AS extra"
    )

    sampled_keys = allocations.filter("crossed > 0").selectExpr(
        "struct(doc_id, source, lot) AS identity", "copies", "extra"
    )
    sampled_df = docs.select(
        doc_key.alias("identity"), F.struct("*").alias("row")
    ).join(sampled_keys, "identity")
    if doc_stats.tallies["repeated"]:
        sampled_df = union_by_name(
            [
                sampled_df.filter("extra = 0"),
                _with_extra_copies(sampled_df.filter("extra > 0")),
            ]
        )
    documents = (
        sampled_df.filter("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )

    unpivot_expr = (
        "stack(2, repeats - extra, copies, extra, copies + 1) AS (repeats, copies)"
    )
    draws = allocations.selectExpr(
        "doc_id", "source", "size", "source_size", "target", unpivot_expr
    ).filter("repeats > 0")
    return Mix(
        documents,
        draws.select(
            "doc_id", "source", "size", "repeats", "source_size", "target", "copies"
        ),
    )


def _with_extra_copies(duplicates: DataFrame) -> DataFrame:
    """Return each `row` with its `copies`, incremented for the first `extra` duplicates of each `identity`.

    Duplicates are ordered by a hash of all their columns. Tied rows are identical, and the serial number only
    serves to spread them across tasks.
    """
    hashed_df = duplicates.selectExpr(
        "*",
        "xxhash64(string(row)) AS content",
        "monotonically_increasing_id() AS serial",
    )
    ranked_df, _ = prefix_sums(
        materialize(hashed_df).rows, ["content", "serial"], ["identity"], place="1"
    )
    return ranked_df.selectExpr("row", "copies + int(place < extra) AS copies")


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0.0))
    else:
        sources, _ = prefix_sums(sources, [F.asc_nulls_last("source")], place="1")
        weight = F.get(
            F.lit([float(value) for value in weights]),
            (F.col("place") % len(weights)).cast("int"),
        )
    return materialize(
        sources.select("source", "source_size", weight.alias("weight"))
    ).rows


def _compute_source_targets(
    sources: DataFrame, budget: float, max_copies: float
) -> DataFrame:
    """Compute each source's `target`, min(cap, weight * a common scale factor), and its `expected` copies.

    Sources reach their caps in order of size / weight. Assuming any source is the first uncapped one gives a
    lower bound on the scale factor, and the correct source gives the exact value. The maximum of these
    candidates therefore equals the result of iteratively redistributing the excess (water-filling).
    """
    cumulative_df, totals = prefix_sums(
        sources.filter("weight > 0"),
        [F.expr("source_size / weight").desc(), "source"],
        roomier_size="source_size",
        roomier_weight="weight",
    )
    capped_size = totals["roomier_size"] - F.col("roomier_size") - F.col("source_size")
    candidate_scales = (budget - max_copies * capped_size) / (
        F.col("roomier_weight") + F.col("weight")
    )
    scale = cumulative_df.agg(F.max(candidate_scales)).first()[0] or 0.0
    target = F.least(F.col("weight") * scale, F.col("source_size") * float(max_copies))
    expected_copies = F.zeroifnull(F.try_divide(target, F.col("source_size"))).cast(
        _FIXED_POINT
    )
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        expected_copies.alias("expected"),
    )
