"""Churn and spend propensity models trained on historical customer behaviour.

Both models are trained on features at ``trained_at`` and outcomes observed up to ``as_of``. They
then score every customer on the features at ``as_of``, for a period of the same length. Scores are
null if the training set is empty.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, isnull, log1p, zeroifnull

from tillhouse.models.history import LOG_MEASURES, build_customer_history
from tillhouse.models.regression import fit_linear, fit_logistic
from tillhouse.session import materialize


def churn_probabilities(
    sales: DataFrame, trained_at: date, as_of: date, l2_penalty: float = 0.005
) -> DataFrame:
    """Estimate each customer's probability of no purchase next period using logistic regression."""
    training_df = build_customer_history(sales, trained_at, until=as_of).select(
        *LOG_MEASURES, isnull("later_spend").cast("double").alias("churned")
    )
    probability = fit_logistic(
        materialize(training_df), LOG_MEASURES, "churned", l2_penalty
    )
    return build_customer_history(sales, as_of).select(
        "customer_id", probability.alias("churn_probability")
    )


def spend_scores(
    sales: DataFrame, trained_at: date, as_of: date, l2_penalty: float = 0.01
) -> DataFrame:
    """Predict each customer's next-period ln(1 + spend) and return the exponentiated prediction."""
    training_df = build_customer_history(sales, trained_at, until=as_of).withColumn(
        "log_spend", log1p(zeroifnull("later_spend"))
    )
    score = exp(fit_linear(training_df, LOG_MEASURES, "log_spend", l2_penalty))
    return build_customer_history(sales, as_of).select(
        "customer_id", score.alias("spend_score")
    )
