"""Train models on labelled rows before a cutoff date and score the remaining rows.

Each job writes `<subject>_model`, `<subject>_predictions` and `<subject>_quality`. With `reuse_model`, it
scores the rows with the stored model instead of retraining.
"""

from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from costloom.functions.sql import holds
from costloom.functions.times import day_start
from costloom.learning import categories, long_runners, unit_prices
from costloom.sources.store import Draft
from costloom.sources.workspace import materialize


def learn_line_category(draft: Draft, cutoff: date, reuse_model: bool = False) -> None:
    """Predict categories for new and uncategorized cost lines."""
    pri = draft.table("pri")
    is_train = f"pri_firstname IS NOT NULL AND pri_newdate < {day_start(cutoff)}"
    _train_and_evaluate(
        draft,
        "category",
        categories,
        pri.filter(is_train),
        pri.filter(f"NOT {holds(is_train)}"),
        reuse_model,
    )


def learn_unit_price(draft: Draft, cutoff: date, reuse_model: bool = False) -> None:
    """Predict missing unit prices and flag outliers among the new ones."""
    pri = draft.table("pri").filter("pri_tbprice > 0 OR pri_tbprice IS NULL")
    is_train = f"pri_tbprice > 0 AND pri_newdate < {day_start(cutoff)}"
    _train_and_evaluate(
        draft,
        "unit_price",
        unit_prices,
        pri.filter(is_train),
        pri.filter(f"NOT {holds(is_train)}"),
        reuse_model,
    )


def learn_long_runner_risk(
    draft: Draft, cutoff: date, reuse_model: bool = False
) -> None:
    """Predict whether each request sampled on or after the cutoff will run for five more minutes."""
    observations = materialize(
        long_runners.build_observations(draft.table("requests"))
    ).rows
    train_df = observations.filter(f"sample_ts < {day_start(cutoff)}")
    scoring_df = observations.filter(f"sample_ts >= {day_start(cutoff)}")
    _train_and_evaluate(
        draft, "long_runner", long_runners, train_df, scoring_df, reuse_model
    )


def _train_and_evaluate(
    draft: Draft,
    subject: str,
    learner: ModuleType,
    train_df: DataFrame,
    scoring_df: DataFrame,
    reuse_model: bool,
) -> None:
    model_table = f"{subject}_model"
    model = (
        draft.base.table(model_table)
        if reuse_model
        else draft.write(model_table, learner.train(train_df)).rows
    )
    predictions = draft.write(
        f"{subject}_predictions", learner.predict(scoring_df, model)
    ).rows
    draft.write(f"{subject}_quality", learner.evaluate(predictions))
