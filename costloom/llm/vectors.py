"""Shared helpers for embedding operators: vector validation, serialization and NumPy conversion."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from costloom.sources.workspace import WrittenTable, materialize

_IS_VALID_EMBEDDING = """
    forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(embedding, x -> x <> 0)
"""
# Safety margin, well above the floating-point error of a computed angle.
_ANGLE_MARGIN = 1e-5


@dataclass(frozen=True)
class VectorBytes:
    """A lossless binary encoding that lets Spark transfer each vector as one value instead of element by element."""

    width: int
    component: type

    @classmethod
    def of(cls, table: WrittenTable) -> "VectorBytes":
        """Return the most compact lossless encoding for a table produced by `clean_vectors`."""
        is_float32 = table.schema["embedding"].dataType.elementType == FloatType()
        return cls(table.tallies["width"], np.float32 if is_float32 else np.float64)

    def pack(self, matrix: np.ndarray) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in matrix.astype(self.component)], pa.binary()
        )

    def unpack(self, packed: pa.Array, width: int) -> np.ndarray:
        """Decode the vectors into the rows of a float64 matrix, zero-padded to `width`."""
        matrix = np.zeros((len(packed), width))
        buffer = b"".join(packed.to_numpy(zero_copy_only=False))
        matrix[:, : self.width] = np.frombuffer(buffer, self.component).reshape(
            -1, self.width
        )
        return matrix


def clean_vectors(embeddings: DataFrame, *extra_cols: str) -> WrittenTable:
    """Deduplicate by `vec_id`, setting `embedding` to null if it is all zeros or has a null or non-finite element.

    Rows with a null id are dropped. For duplicate ids, the greatest valid vector in sort order is kept.
    The result's `tallies` are `usable`, the number of valid vectors, and `width`, their maximum dimension.
    """
    entry = F.struct(
        F.expr(f"if({_IS_VALID_EMBEDDING}, embedding, NULL) AS embedding"), *extra_cols
    )
    by_id = embeddings.filter("vec_id IS NOT NULL").groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    return materialize(
        by_id.agg(F.max(entry).alias("entry")).select("vec_id", "entry.*"),
        usable="count(embedding)",
        width="coalesce(max(array_size(embedding)), 1)",
    )


def cosine(left_col: str, right_col: str, width: int) -> Column:
    """Compute the cosine similarity of two columns of valid vectors, in double precision."""

    @F.arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            np.vecdot(as_unit_vectors(left, width), as_unit_vectors(right, width))
        )

    return cosine_similarity(left_col, right_col)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert the vectors to the rows of a float64 matrix, zero-padded to `width`."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def quantize_vectors(vectors: pa.Array, width: int) -> pa.StructArray:
    """Quantize each valid vector's direction to int8 (`steps`), with an upper bound on the angular error (`blur`)."""
    unit_vectors = as_unit_vectors(vectors, width)
    quantized = np.rint(
        unit_vectors * (127 / np.abs(unit_vectors).max(axis=1, keepdims=True))
    )
    error_bound = (
        np.arccos(np.minimum(np.vecdot(unit_vectors, normalize_rows(quantized)), 1))
        + _ANGLE_MARGIN
    )
    packed = pa.array([row.tobytes() for row in quantized.astype(np.int8)], pa.binary())
    return pa.StructArray.from_arrays(
        [packed, error_bound.astype(np.float32)], ["steps", "blur"]
    )


def dequantize_unit_vectors(codes: pa.ChunkedArray) -> np.ndarray:
    """Decode the `steps` field from `quantize_vectors` into a matrix of unit-length rows."""
    return normalize_rows(
        np.frombuffer(b"".join(codes.to_pylist()), np.int8)
        .reshape(len(codes), -1)
        .astype(np.float64)
    )


def as_unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert valid vectors to L2-normalized rows, rescaling them first to avoid overflow when squaring."""
    matrix = as_matrix(vectors, width)
    return normalize_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
