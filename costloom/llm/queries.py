"""Corpus queries with production settings. Each takes a Spark session and the directory containing the tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.llm import recipe
from costloom.llm.chat import build_prefix_examples
from costloom.llm.embedding_dedup import cluster_embeddings
from costloom.llm.mixing import mix_sources
from costloom.llm.neighbours import build_index, find_nearest_neighbours
from costloom.llm.packing import pack_documents
from costloom.llm.pii.detection import (
    find_personal_data,
    label_by_patterns,
    train_tagger,
)
from costloom.llm.pii.patterns import KINDS
from costloom.llm.quality import extract_corpus_features, train_quality_model
from costloom.llm.sharding import assign_shards, stored_size
from costloom.llm.simhash import simhash_groups
from costloom.llm.tables import read_corpus_table
from costloom.llm.tokenizer import Tokenizer
from costloom.llm.urls import apply_url_rules


def embedding_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, its cluster, and whether it is retained."""
    return cluster_embeddings(
        read_corpus_table(spark, location, "embeddings"), recipe.DUPLICATE_COSINE
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's word count, its source's total and target word counts, and its sampled word count.

    Duplicate input rows are preserved.
    """
    docs = read_corpus_table(spark, location, "documents")
    draws = mix_sources(
        docs, recipe.SOURCE_WEIGHTS, recipe.MIX_SHARE, recipe.MAX_COPIES
    ).draws
    exploded_df = draws.withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
    return exploded_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Pack all documents into training sequences of token IDs, each listing the documents and spans it contains."""
    docs = read_corpus_table(spark, location, "documents")
    return pack_documents(docs, Tokenizer.from_file(), recipe.SEQUENCE_LENGTHS)


def balanced_shards(spark: SparkSession, location: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size.

    Documents are sorted by checksum, so identical texts are adjacent and are separated only at shard boundaries.
    """
    manifest = read_corpus_table(spark, location, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    sharded_df = assign_shards(
        manifest,
        recipe.SHARDS,
        order=["text_crc32", "size", "doc_id"],
        size=F.col("size"),
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "byte_offset",
    )


def chat_examples(spark: SparkSession, location: str) -> DataFrame:
    """Return one training example per assistant turn, with its context and loss mask."""
    return build_prefix_examples(
        read_corpus_table(spark, location, "conversations")
    ).filter("trainable")


def embedding_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of each vector in the configured query set."""
    embeddings = read_corpus_table(spark, location, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % recipe.QUERY_EVERY == 0)
    return find_nearest_neighbours(build_index(embeddings, recipe.NEIGHBOURS), queries)


def personal_data_report(spark: SparkSession, location: str) -> DataFrame:
    """Report PII per document: counts by kind and a digest of the pattern matches, plus all spans as a string."""
    docs = read_corpus_table(spark, location, "documents")
    pii_df = find_personal_data(docs, train_tagger(label_by_patterns(docs)))
    pattern_spans = F.filter("spans", lambda span: ~span.learned)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii_df.select(
        "doc_id",
        *map(count_spans, KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(pattern_spans)).cast("bigint").alias("n_learned"),
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document with a quality model trained without the held-out labels."""
    docs, labels = (
        read_corpus_table(spark, location, name) for name in ("documents", "labels")
    )
    features_df = extract_corpus_features(docs, recipe.get_trusted_doc_ids(labels))
    score = train_quality_model(features_df).score_features(F.col("features"))
    scored_df = features_df.select(
        "doc_id", recipe.is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= recipe.QUALITY_THRESHOLD).cast("int")
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each page's host, path, best-matching rule and verdict, including blocks inherited from its aliases."""
    rules = spark.createDataFrame(
        list(recipe.URL_RULES), "host string, path string, verdict string"
    )
    verdicts = apply_url_rules(read_corpus_table(spark, location, "pages"), rules)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def simhash_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its near-duplicate group."""
    docs = read_corpus_table(spark, location, "documents")
    groups = simhash_groups(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )
