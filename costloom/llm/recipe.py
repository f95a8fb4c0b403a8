"""Production settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUALITY_THRESHOLD = 0.7
FOLDS, HELD_OUT_FOLD = 4, 2

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
DUPLICATE_COSINE = 0.93

# Weights cycle over the sources in code-point order. The mix is 1.5x the size of its input.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE, MAX_COPIES = 1.5, 2

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)
SHARDS = 16

NEIGHBOURS, QUERY_EVERY = 10, 100

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the fold held out for model evaluation. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )


def get_trusted_doc_ids(labels: DataFrame) -> DataFrame:
    """Return the IDs of documents labelled high quality, excluding the held-out fold."""
    return labels.filter((F.col("quality") == 1) & ~is_held_out()).select("doc_id")
