"""Estimate typical unit prices for cost lines, to suggest missing prices and flag mistyped ones."""

from pyspark.sql import DataFrame

from costloom.functions.rules import MATERIAL_COLUMN
from costloom.functions.sql import holds, aliased_columns, only_if
from costloom.learning.clues import (
    IS_WHOLE_NAME,
    NAME_EXPR,
    with_best_prediction,
    whole_name_feature,
    explode_name_features,
)
from costloom.operators.joins import union_by_name
from costloom.operators.ranking import lower_median

SUSPICIOUS_FACTOR = 5

# Prices are counted in 0.1%-wide log bins. About 41,000 cover the money type, which bounds window partition size.
_BINS_PER_E = 1000
# Prior spread, in bins, for a feature with a single observation.
_UNSEEN_SPREAD = 3000


def train(lines: DataFrame) -> DataFrame:
    """Compute each feature's median `price` and price `spread`, using positive prices only.

    Medians and quartiles are used because the data contains prices mistyped by a factor of ten. A material's
    assembly costs also count as prices for its name, so it has an estimate before any line references it.
    """
    price_counts = (
        lines.selectExpr(NAME_EXPR, "pri_tbprice AS price")
        .filter("price > 0")
        .groupBy("name", "price")
        .count()
    )
    assembly_costs = lines.selectExpr(
        f"{whole_name_feature(MATERIAL_COLUMN)} AS clue",
        "pri_clcost AS price",
        "1L AS count",
    )
    histogram = (
        union_by_name(
            [
                explode_name_features(price_counts),
                assembly_costs.filter("clue IS NOT NULL AND price > 0").distinct(),
            ]
        )
        .groupBy("clue", *aliased_columns(bin=f"floor(ln(price) * {_BINS_PER_E})"))
        .agg(*aliased_columns(size="sum(count)", price="min(price)"))
    )
    cumulative_fraction = "sum(size) OVER (PARTITION BY clue ORDER BY bin) / sum(size) OVER (PARTITION BY clue)"
    iqr = f"min({only_if('reached > 0.75', 'bin')}) - min({only_if('reached >= 0.25', 'bin')})"
    aggregates = aliased_columns(
        price=f"double(min({only_if('reached >= 0.5', 'price')}))",
        spread=f"({iqr} + {_UNSEEN_SPREAD} / sqrt(sum(size))) / {_BINS_PER_E}",
    )
    return (
        histogram.selectExpr("*", f"{cumulative_fraction} AS reached")
        .groupBy("clue")
        .agg(*aggregates)
    )


def predict(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each line's price by exact name, falling back to its lowest-spread feature, and flag outliers."""
    is_outlier = f"pri_tbprice > best.price * {SUSPICIOUS_FACTOR} OR pri_tbprice < best.price / {SUSPICIOUS_FACTOR}"
    return with_best_prediction(
        lines, model, f"struct({IS_WHOLE_NAME}, -spread, price)"
    ).selectExpr(
        "pri_nbr",
        "pri_tbprice",
        "best.price AS expected_price",
        f"{holds(is_outlier)} AS suspicious",
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the median absolute log error, |ln(expected / stored)|, over the lines that have a price."""
    error_micros = "bigint(abs(ln(expected_price) - ln(pri_tbprice)) * 1e6)"
    errors = predictions.selectExpr("true AS scored", f"{error_micros} AS error")
    median = lower_median(errors, ["scored"], "error", "median")
    return median.agg(*aliased_columns(median_log_error="max(median) / 1e6"))
