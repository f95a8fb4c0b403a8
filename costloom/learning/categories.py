"""Category prediction for cost lines. The cost update skips lines that have no category."""

from pyspark.sql import DataFrame

from costloom.functions.sql import aliased_columns
from costloom.learning.clues import (
    NAME_EXPR,
    with_best_prediction,
    explode_name_features,
)

# Smoothing pseudocount added to each feature's total, so that rare features aren't overconfident.
_DOUBT = 0.5


def train(lines: DataFrame) -> DataFrame:
    """Compute each feature's most frequent `category` and its `confidence` from the categorized lines."""
    labelled_names = lines.filter("pri_firstname IS NOT NULL").selectExpr(
        NAME_EXPR, "pri_firstname AS category"
    )
    features = explode_name_features(labelled_names.groupBy("name", "category").count())
    category_counts = features.groupBy("clue", "category").agg(
        *aliased_columns(votes="sum(count)")
    )
    return category_counts.groupBy("clue").agg(
        *aliased_columns(
            category="max(struct(votes, category)).category",
            confidence=f"max(votes) / (sum(votes) + {_DOUBT}D)",
        )
    )


def predict(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each line's category from its highest-confidence feature."""
    return with_best_prediction(
        lines, model, "struct(confidence, category)"
    ).selectExpr(
        "pri_nbr",
        "pri_firstname",
        "best.category AS suggested_category",
        "best.confidence",
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute accuracy over the lines that have a category."""
    labelled = predictions.filter("pri_firstname IS NOT NULL")
    return labelled.agg(
        *aliased_columns(
            lines="count(*)", accuracy="avg(int(pri_firstname <=> suggested_category))"
        )
    )
