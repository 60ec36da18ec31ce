"""Predict repair cost from an outage's technology, downtime and root cause."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from wattledger.functions.sql import literal
from wattledger.session import checkpoint_with_metrics

# Words and technologies are hashed into separate feature spaces, so the two never collide.
NUM_WORD_FEATURES = 1 << 16
NUM_TECHNOLOGY_FEATURES = 1 << 12
RIDGE_PENALTY = 0.01

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_TECHNOLOGY_TOKEN = "concat('technology=', coalesce(lower(trim(technology)), ''))"
_CAUSE_WORDS = (
    f"regexp_extract_all(lower(coalesce(root_cause, '')), {literal(_WORD_PATTERN)}, 0)"
)
_FEATURE_EXPRS = (
    f"array({_TECHNOLOGY_TOKEN}) AS kinds",
    f"{_CAUSE_WORDS} AS words",
    "log1p(greatest(downtime_hours, 0)) AS log_downtime",
    "double(downtime_hours IS NULL) AS downtime_unknown",
)


def with_data_split(outages_df: DataFrame) -> DataFrame:
    """Add `data_split`: 'unlabelled' without a positive cost, else 'test' or 'train' by claim id."""
    return outages_df.selectExpr(
        "*",
        """CASE
            WHEN (repair_cost > 0) IS NOT TRUE THEN 'unlabelled'
            WHEN right(claim_id, 1) IN ('0', '5') THEN 'test'
            ELSE 'train'
        END AS data_split""",
    )


def with_predicted_cost(outages_df: DataFrame, keep: list[str]) -> DataFrame:
    """Return the `keep` columns and `predicted_cost`, from a model fitted on the 'train' split.

    Costs span orders of magnitude, so a ridge regression predicts log cost from the root cause
    words, the technology and log downtime. Predictions are clipped to the range of the training
    costs. With no training rows, every prediction is one dollar.
    """
    label_expr = "IF(data_split = 'train', ln(repair_cost), NULL) AS label"
    features_df, metrics = checkpoint_with_metrics(
        outages_df.selectExpr(*keep, label_expr, *_FEATURE_EXPRS),
        low="coalesce(min(label), 0)",
        high="coalesce(max(label), 0)",
    )
    min_label = metrics["low"]
    max_label = metrics["high"]
    if min_label == max_label:
        return features_df.selectExpr(
            *keep, f"{literal(math.exp(min_label))} AS predicted_cost"
        )

    feature_cols = ["has_word", "is_kind", "log_downtime", "downtime_unknown"]
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="has_word",
            numFeatures=NUM_WORD_FEATURES,
            binary=True,
        ),
        HashingTF(
            inputCol="kinds", outputCol="is_kind", numFeatures=NUM_TECHNOLOGY_FEATURES
        ),
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LinearRegression(solver="l-bfgs", regParam=RIDGE_PENALTY, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(features_df.filter("label IS NOT NULL"))
    clipped_prediction = (
        f"least(greatest(prediction, {literal(min_label)}), {literal(max_label)})"
    )
    return model.transform(features_df).selectExpr(
        *keep, f"exp({clipped_prediction}) AS predicted_cost"
    )
