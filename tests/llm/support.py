"""Synthetic test corpora and helpers. The corpora contain no real text or personal data."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"

_SYLLABLES = "ba ne ti lo su ra men ka do vi an est or il um the".split()
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "identity",
    "_identity",
    "place",
    "copies",
    "size",
    "row",
    "key",
    "_range",
    "features",
    "odd.name",
    "Id",
)


def table(spark, schema_ddl: str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def generate_prose(seed: int, min_words: int = 120) -> str:
    rng, sentences = Random(seed), []
    while min_words > 0:
        length = rng.randint(5, 14)
        sentence = " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ", ", ".\n"]))
        min_words -= length
    return "".join(sentences).strip()


def generate_junk_text(seed: int) -> str:
    words = generate_prose(seed).split()
    variants = (
        " ".join(f"{word}$$$" for word in words),
        " ".join(words).upper(),
        " ".join(words[:3] * 40),
    )
    return variants[seed % len(variants)]


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        marker in get_physical_plan(df) for marker in ("Python", "Pandas", "InArrow")
    )
