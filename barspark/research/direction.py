"""Logistic regression that predicts whether the price will be higher a few bars later, for use as an entry filter."""

import json
import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.functions.clock import date_of, time_literal
from barspark.functions.columns import named_columns
from barspark.indicators.standard import standard_indicators
from barspark.session import checkpoint
from barspark.sources.files import HadoopFileStore

log = logging.getLogger(__name__)

# Price differences are normalized by the average true range (ATR), so one model works at any price level.
_FEATURES = [
    "(close - open) / usual_range",
    "(close - ema_9) / usual_range",
    "(ema_9 - ema_50) / usual_range",
    "(close - sma_20) / usual_range",
    "(macd_line - macd_signal) / usual_range",
    "(high - low) / usual_range",
    "(nanvl(rsi_14, 50) - 50) / 10",
]

# Features are clipped to this magnitude so that a bad bar cannot cause an overconfident prediction.
_FEATURE_LIMIT = 5
_LOGIT_LIMIT = 15


def with_features(bars: DataFrame) -> DataFrame:
    """Compute ``features`` for each bar without lookahead. ``bars`` must contain one series per symbol."""
    clipped_exprs = [
        f"greatest(-{_FEATURE_LIMIT}, least({_FEATURE_LIMIT}, coalesce({feature}, 0)))"
        for feature in _FEATURES
    ]
    return (
        standard_indicators(bars, keep=["open", "high", "low", "close"])
        .selectExpr("*", "IF(atr_14 > 1e-6, atr_14, NULL) AS usual_range")
        .selectExpr(
            "symbol", "ts", "close", f"array({', '.join(clipped_exprs)}) AS features"
        )
    )


def build_labelled_examples(
    bars: DataFrame, holdout_start: datetime, horizon: int = 6
) -> DataFrame:
    """Label each bar with at least ``horizon`` later bars in its session and assign it to ``train`` or ``test``."""
    future_close = (
        f"lead(close, {horizon}) OVER (PARTITION BY symbol, {date_of()} ORDER BY ts)"
    )
    split_expr = f"IF(ts < {time_literal(holdout_start)}, 'train', 'test')"
    labelled = with_features(bars).select(
        "symbol",
        "ts",
        *named_columns(sample=split_expr, label=f"{future_close} > close"),
        "features",
    )
    return labelled.where("label IS NOT NULL")


def fit(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model, adding one all-zero example per class so that the fit is defined for any input."""
    neutral_examples = train_df.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "id = 1 AS label", f"array_repeat(0D, {len(_FEATURES)}) AS features"
    )
    examples = train_df.select("label", "features").unionByName(neutral_examples)
    examples = examples.select(
        F.col("label").cast("double"), array_to_vector("features").alias("features")
    )
    return LogisticRegression(
        family="binomial", maxIter=25, regParam=1e-3, tol=1e-4
    ).fit(examples)


def score(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace ``features`` with the predicted ``probability`` of a price increase, strictly between 0 and 1."""
    terms = [
        f"{weight}D * features[{i}]"
        for i, weight in enumerate(model.coefficients.toArray())
    ]
    logit = f"greatest(-{_LOGIT_LIMIT}, least({_LOGIT_LIMIT}, {model.intercept}D + {' + '.join(terms)}))"
    return examples.selectExpr(
        "* EXCEPT (features)", f"1 / (1 + exp(-{logit})) AS probability"
    )


def compute_log_losses(scored: DataFrame) -> DataFrame:
    """Return the mean log loss per split for the model and for a baseline that predicts the training base rate."""
    split_metrics = scored.groupBy("sample").agg(
        *named_columns(
            rows="count(*)",
            rises="avg(int(label))",
            log_loss="-avg(ln(IF(label, probability, 1 - probability)))",
        )
    )
    base_rate = split_metrics.where("sample = 'train'").select("rises").scalar()
    return split_metrics.withColumn("base", base_rate).selectExpr(
        "sample",
        "rows",
        "log_loss",
        "-(rises * ln(base) + (1 - rises) * ln(1 - base)) AS baseline_log_loss",
    )


def train_direction_model(
    bars: DataFrame, holdout_start: datetime, output_dir: str
) -> DataFrame:
    """Train on the bars before ``holdout_start`` and score all labelled bars.

    Writes ``model`` (for ``LogisticRegressionModel.load``) and ``log_loss.json`` to a new directory, ``output_dir``.
    """
    examples = checkpoint(build_labelled_examples(bars, holdout_start))
    model = fit(examples.where("sample = 'train'"))
    model.save(f"{output_dir}/model")
    scored = score(examples, model)
    report = json.dumps([row.asDict() for row in compute_log_losses(scored).collect()])
    HadoopFileStore(bars.sparkSession, output_dir).publish_text("log_loss.json", report)
    log.info("saved the direction model under %s; log loss: %s", output_dir, report)
    return scored
