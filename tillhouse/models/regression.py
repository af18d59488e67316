"""Ridge regressions for small feature sets, solved to full precision from aggregates.

Both models minimise the mean loss plus ``l2_penalty`` times the sum of squared weights, with
unscaled features and an unpenalised intercept. With so few weights, second-order methods need only
a few passes over the data, whereas gradient methods take dozens.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, covar_pop, exp, expr, lit

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-6


def _linear_predictor(features: Sequence[str], coefficients: Sequence[float]) -> Column:
    terms = zip(coefficients, ["1", *features], strict=True)
    return expr(" + ".join(f"{float(weight)!r}D * {term}" for weight, term in terms))


def fit_linear(
    df: DataFrame, features: Sequence[str], target: str, l2_penalty: float
) -> Column:
    """Fit a linear model in one pass and return the prediction column, null if ``df`` is empty."""
    variables = [*features, target]
    count, means, covariances = df.agg(
        F.count("*"),
        array(*map(avg, variables)),
        array(*(covar_pop(x, y) for x in features for y in variables)),
    ).first()
    if count == 0:
        return lit(None).cast("double")
    moments = np.reshape(covariances, (len(features), len(variables)))
    weights = np.linalg.solve(
        moments[:, :-1] + l2_penalty * np.eye(len(features)), moments[:, -1]
    )
    return _linear_predictor(features, [means[-1] - weights @ means[:-1], *weights])


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, l2_penalty: float
) -> Column:
    """Minimise the log loss using Newton's method and return the predicted probability of label 1.

    The prediction is the label itself if there is only one class, and null if ``df`` is empty.
    """
    positive_rate = df.agg(avg(label)).first()[0]
    if positive_rate in (None, 0, 1):
        return lit(positive_rate).cast("double")

    ridge = np.diag([0, *[2 * l2_penalty] * len(features)])
    coefficients = np.array(
        [np.log(positive_rate / (1 - positive_rate)), *[0] * len(features)]
    )
    best_coefficients = coefficients
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        loss, gradient, hessian = _log_loss(df, features, label, coefficients)
        loss += coefficients @ ridge @ coefficients / 2
        if loss > best_loss and not np.isclose(loss, best_loss, rtol=1e-12, atol=0):
            coefficients = (best_coefficients + coefficients) / 2
            continue
        step = np.linalg.solve(hessian + ridge, gradient + ridge @ coefficients)
        best_coefficients = coefficients
        best_loss = loss
        coefficients = coefficients - step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return 1 / (1 + exp(-_linear_predictor(features, coefficients)))
    raise ArithmeticError(
        f"the logistic model did not settle in {_MAX_ITERATIONS} passes"
    )


def _log_loss(
    df: DataFrame, features: Sequence[str], label: str, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, its gradient and its Hessian in one pass."""
    terms = ["1", *features]
    gradient_exprs = (f"avg((chance - {label}) * {term})" for term in terms)
    hessian_exprs = (
        f"avg(chance * (1 - chance) * {x} * {y})" for x in terms for y in terms
    )
    loss, gradient, hessian = (
        df.withColumn("margin", _linear_predictor(features, coefficients))
        .withColumn("chance", expr("1 / (1 + exp(-margin))"))
        .selectExpr(
            f"avg(greatest(margin, 0) + log1p(exp(-abs(margin))) - {label} * margin)",
            f"array({', '.join(gradient_exprs)})",
            f"array({', '.join(hessian_exprs)})",
        )
        .first()
    )
    return loss, np.array(gradient), np.reshape(hessian, (len(terms), len(terms)))
