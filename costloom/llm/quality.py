"""A text quality classifier trained with positive-unlabelled (PU) learning.

Uses the non-negative risk estimator of Kiryo et al. (2017). The class prior comes from the best-bin
estimator of Garg et al. (2021).
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.llm.optimizer import minimize
from costloom.llm.tables import collect_sample
from costloom.llm.text_features import FEATURES, text_features
from costloom.llm.vectors import as_matrix
from costloom.operators.joins import join_lookup
from costloom.sources.workspace import materialize

log = logging.getLogger(__name__)

# Prevents tiny deviations from becoming outliers when a feature has near-zero variance among the positives.
_MIN_FEATURE_SCALE = 0.03
_WEIGHT_DECAY = 1e-3
_STEPS = 300
_BINS = 40
_INITIAL_PRIOR = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over each feature's deviation above and below the median of the positives."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, text: Column) -> Column:
        """Score the full text from 0 to 1, where higher means more likely high quality. Text with no words scores 0."""
        return self.score_features(text_features(text))

    def score_features(self, features: Column) -> Column:
        """Compute the quality score from precomputed `text_features`."""

        @F.arrow_udf("double")
        def quality(batch: pa.Array) -> pa.Array:
            scores = np.zeros(len(batch))
            is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
            scores[is_valid] = self.predict(as_matrix(batch.drop_null(), len(FEATURES)))
            return pa.array(scores)

        return quality(features)

    def predict(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((self.inputs(features) * self.weights).sum(axis=1))

    def inputs(self, features: np.ndarray) -> np.ndarray:
        deviations = (features - self.centre) / self.spread
        outlier_scores = np.log1p(
            np.maximum(np.hstack([deviations, -deviations]) - 1, 0)
        )
        return np.hstack([outlier_scores, np.ones((len(features), 1))])


def extract_corpus_features(docs: DataFrame, trusted_df: DataFrame) -> DataFrame:
    """Return `doc_id`, text `features` and a `trusted` flag (the ID is in `trusted_df`) for each row of `docs`.

    The text is read once and never shuffled. Null IDs are not trusted, and duplicates in `trusted_df` are ignored.
    """
    features_df = materialize(
        docs.select("doc_id", text_features(F.col("text")).alias("features"))
    ).rows
    trusted_ids = trusted_df.select(
        F.col("doc_id").cast(features_df.schema["doc_id"].dataType),
        F.lit(True).alias("trusted"),
    )
    return materialize(
        join_lookup(features_df, trusted_ids.distinct(), ["doc_id"]).fillna(
            {"trusted": False}
        )
    ).rows


def train_quality_model(
    features_df: DataFrame, max_examples: int = 20_000, prior: float | None = None
) -> QualityModel:
    """Train a quality model on the output of `extract_corpus_features`. No negative labels are required.

    Trusted documents are the positives, and the whole corpus is the unlabelled set. The weights are fitted on
    at most `max_examples` of each. If `prior`, the fraction of high-quality documents, is omitted, it is
    estimated over all documents. Scores depend only on the text, so identical texts get identical scores.

    * Null, empty and blank texts are excluded from training and score 0. Long texts are not truncated.
    * Duplicate rows count once per occurrence. Other columns are ignored.
    * With fewer than two positives (e.g. an empty table), training is skipped and every text passes.
    """
    if prior is not None and not 0 < prior <= 1:
        raise ValueError("prior must lie between 0 and 1")
    corpus = features_df.filter("features IS NOT NULL")
    positives, unlabelled = (
        as_matrix(
            collect_sample(df, max_examples, ["doc_id", "features"], "features")[
                "features"
            ],
            len(FEATURES),
        )
        for df in (corpus.filter("trusted"), corpus)
    )
    if len(positives) < 2:
        log.warning(
            "there are too few trusted documents to learn from; every text will pass"
        )
        num_features = len(FEATURES)
        return QualityModel(
            np.zeros(num_features),
            np.ones(num_features),
            np.append(np.zeros(2 * num_features), math.inf),
            1.0,
        )
    if prior is None:
        prior = _estimate_prior(corpus, positives, unlabelled)
        log.info("an estimated %.1f%% of the corpus is good", 100 * prior)
    return fit_positive_unlabelled(positives, unlabelled, prior)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows whose `text` scores at least `threshold`. Preserves all columns and requires no shuffle."""
    return docs.filter(model.score(F.col("text")) >= threshold)


def fit_positive_unlabelled(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> QualityModel:
    """Fit a model by minimizing the non-negative PU risk with sigmoid loss.

    The negative-class risk is estimated as the risk on the unlabelled rows minus the positives' contribution.
    An estimate below zero indicates overfitting, so in that case the step performs gradient ascent on it instead.
    """
    low, centre, high = np.quantile(positives, [0.16, 0.5, 0.84], axis=0)
    weights = np.zeros(2 * positives.shape[1] + 1)
    model = QualityModel(
        centre, np.maximum((high - low) / 2, _MIN_FEATURE_SCALE), weights, prior
    )
    positive_inputs = model.inputs(positives)
    unlabelled_inputs = model.inputs(unlabelled)
    decay = np.append(np.full(len(weights) - 1, _WEIGHT_DECAY), 0)

    def compute_mean_score_and_grad(inputs: np.ndarray) -> tuple[float, np.ndarray]:
        scores = _sigmoid(inputs @ weights)
        return scores.mean(), (scores * (1 - scores)) @ inputs / len(inputs)

    def compute_gradient() -> list[np.ndarray]:
        (positive_mean, positive_grad), (unlabelled_mean, unlabelled_grad) = (
            compute_mean_score_and_grad(positive_inputs),
            compute_mean_score_and_grad(unlabelled_inputs),
        )
        negative_risk = unlabelled_mean - prior * positive_mean
        negative_grad = unlabelled_grad - prior * positive_grad
        if negative_risk < 0:
            return [-negative_grad + decay * weights]
        return [negative_grad - prior * positive_grad + decay * weights]

    minimize([weights], compute_gradient, _STEPS, rate=0.1)
    return model


def _estimate_prior(
    corpus: DataFrame, positives: np.ndarray, unlabelled: np.ndarray
) -> float:
    """Estimate the class prior with best-bin estimation.

    At a score threshold that only high-quality documents reach, the prior equals the corpus pass rate divided
    by the positives' pass rate. The threshold with the lowest upper confidence bound on that ratio is used.
    Scores come from an initial model fitted on half of the positives; the other half gives their pass rates.
    """
    ranker = fit_positive_unlabelled(positives[::2], unlabelled, _INITIAL_PRIOR)
    held_out_scores = ranker.predict(positives[1::2])
    thresholds = np.unique(
        np.quantile(held_out_scores, np.linspace(0, 0.9, _BINS) ** 2, method="lower")
    )
    scores = corpus.select(ranker.score_features(F.col("features")).alias("score"))
    corpus_rates = np.array(
        scores.agg(
            *(F.avg((F.col("score") >= float(t)).cast("int")) for t in thresholds)
        ).first()
    )
    positive_rates = (held_out_scores >= thresholds[:, None]).mean(axis=1)
    best_bin = np.argmin(
        corpus_rates / _wilson_lower_bound(positive_rates, len(held_out_scores))
    )
    return float(min(corpus_rates[best_bin] / positive_rates[best_bin], 1.0))


def _wilson_lower_bound(rates: np.ndarray, trials: int) -> np.ndarray:
    """Return the lower bound of the Wilson score interval (z = 3) for each observed rate."""
    correction = 3**2 / trials
    return (
        rates
        + correction / 2
        - np.sqrt(correction * (rates * (1 - rates) + correction / 4))
    ) / (1 + correction)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
