"""Feature extraction from line names, and decision lists that predict from the top-ranked feature.

A model is a regular table with one row per feature (the `clue` column), so it can be as large as the vocabulary.
"""

from pyspark.sql import DataFrame

from costloom.functions.sql import aliased_columns, quoted
from costloom.operators.joins import join_lookup

# Treat a null name as an empty string, since neither carries any information.
NAME_EXPR = "coalesce(pri_part, '') AS name"
IS_WHOLE_NAME = "startswith(clue, 'name:')"

_SEPARATOR_PATTERN = r"[^\p{L}\p{N}.]+"


def whole_name_feature(name: str) -> str:
    """Build the exact-match feature for a name."""
    return f"concat('name:', {name})"


def explode_name_features(names: DataFrame) -> DataFrame:
    """Explode each `name` into one row per feature (`clue`): the full name, each word, its shape and a constant.

    The shape masks letters and digits, so that unseen material numbers can still be recognized.
    """
    words = f"transform(array_remove(split(name, {quoted(_SEPARATOR_PATTERN)}), ''), word -> concat('word:', word))"
    shape = "regexp_replace(regexp_replace(name, '[A-Za-z]+', 'a'), '[0-9]+', '9')"
    features = f"array_union(array('any', {whole_name_feature('name')}, concat('shape:', {shape})), {words})"
    return names.selectExpr("*", f"explode({features}) AS clue")


def with_best_prediction(
    lines: DataFrame, model: DataFrame, ranking_expr: str
) -> DataFrame:
    """Add a `best` column holding the maximum of the struct `ranking_expr` over each line's features."""
    lines = lines.selectExpr("*", NAME_EXPR)
    matched_features = join_lookup(
        explode_name_features(lines.select("name").distinct()), model, ["clue"], "inner"
    )
    return join_lookup(
        lines,
        matched_features.groupBy("name").agg(
            *aliased_columns(best=f"max({ranking_expr})")
        ),
        ["name"],
    )
