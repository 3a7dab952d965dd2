"""Train/holdout splitting and model evaluation metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# One in this many employees is held out. Splitting by employee prevents leakage into the holdout set.
HOLDOUT_MODULUS = 5
_SCORE_BINS = 10_000


def is_held_out() -> Column:
    """Return whether the row's employee is excluded from training. Holdout rows are still scored."""
    return F.col("employee_id") % HOLDOUT_MODULUS == 0


def evaluate_classifier(predictions: DataFrame, probability_column: str) -> DataFrame:
    """Return one row with the ROC AUC and mean squared error on the labelled holdout set.

    `baseline_squared_error` is the MSE of always predicting the training mean. AUC is computed from
    a histogram of the scores to avoid sorting the full dataset.
    """
    label = F.col("label")
    held_out = F.col("held_out")
    histogram = (
        predictions.filter(label.isNotNull())
        .groupBy(F.floor(F.col(probability_column) * _SCORE_BINS).alias("bin"))
        .agg(
            F.count_if(~held_out).alias("trained"),
            F.count_if(~held_out & (label == 1)).alias("trained_positives"),
            F.count_if(held_out & (label == 1)).alias("positives"),
            F.count_if(held_out & (label == 0)).alias("negatives"),
            F.sum(F.when(held_out, (F.col(probability_column) - label) ** 2)).alias(
                "error"
            ),
        )
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("bin")) - F.col("negatives") / 2
    )
    positives = F.sum("positives").cast("double")
    negatives = F.sum("negatives")
    training_mean = F.try_divide(F.sum("trained_positives"), F.sum("trained"))
    baseline_error = positives * (1 - training_mean) ** 2 + negatives * training_mean**2
    return histogram.withColumn("wins", F.col("positives") * negatives_below).agg(
        F.zeroifnull(F.sum("trained")).alias("training_rows"),
        F.zeroifnull(F.sum("positives") + negatives).alias("held_out_rows"),
        F.try_divide(F.sum("wins"), positives * negatives).alias("area_under_roc"),
        F.try_divide(F.sum("error"), positives + negatives).alias("mean_squared_error"),
        F.try_divide(baseline_error, positives + negatives).alias(
            "baseline_squared_error"
        ),
    )
