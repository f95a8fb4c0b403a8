"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except
the last preserves its input columns, including extra ones. All stages accept empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.llm import recipe
from costloom.llm.mixing import mix_sources
from costloom.llm.packing import pack_documents
from costloom.llm.pii.detection import (
    label_by_patterns,
    redact_personal_data,
    train_tagger,
)
from costloom.llm.quality import (
    filter_by_quality,
    extract_corpus_features,
    train_quality_model,
)
from costloom.llm.simhash import drop_near_duplicates
from costloom.llm.tables import read_corpus_table
from costloom.llm.tokenizer import Tokenizer
from costloom.session import build_session
from costloom.sources.workspace import materialize, short_lived_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on `docs` and the trusted ids in `labels`.

    Null, empty and blank texts are dropped. Other rows are scored on their full text only, so duplicate rows
    and identical texts get the same result, and nulls in other columns have no effect.
    """
    trusted_ids = recipe.get_trusted_doc_ids(read_corpus_table(spark, sf_dir, "labels"))
    model = train_quality_model(extract_corpus_features(docs, trusted_ids))
    return filter_by_quality(docs, model, recipe.QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates.

    Exact duplicates are removed too, and all texts with no words form one group. Long texts are not truncated.
    """
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders throughout each text, and set `n_chars` to the new length.

    All rows are preserved, including duplicates. A null text stays null and has a null length.
    """
    redacted = redact_personal_data(docs, train_tagger(label_by_patterns(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source's share of words matches its weight.

    Null counts as a source and copies keep their id. Texts with no words have zero weight, and duplicate rows
    are sampled independently.
    """
    return mix_sources(
        docs, recipe.SOURCE_WEIGHTS, recipe.MIX_SHARE, recipe.MAX_COPIES
    ).documents


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, returning one row per training sequence.

    A long text spans multiple sequences. A null or empty text produces only the end-of-text token.
    """
    return pack_documents(docs, Tokenizer.from_file(), recipe.SEQUENCE_LENGTHS)


STAGES = [
    ("quality_filter", filter_quality),
    ("simhash_dedup", deduplicate),
    ("pii_redaction", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir)).rows
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    spark = build_session()
    with short_lived_tables(spark):
        run(spark, arguments.tables).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
