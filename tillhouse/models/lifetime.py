"""Customer lifetime value using the MBG/NBD buy-till-you-die model.

Each active customer purchases at an individual rate and, after each purchase day, may churn
permanently with an individual probability. Rates are gamma-distributed and churn probabilities are
beta-distributed. This is the BG/NBD model of Fader, Hardie and Lee, "Counting Your Customers the
Easy Way" (2005), as modified by Batislam, Denizel and Filiztekin (2007) to allow churn after the
first purchase.

The model has no seasonality, so spend within a horizon is scaled by a market-wide seasonal factor.
"""

import json
import math
from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expm1,
    expr,
    from_json,
    lit,
    log1p,
    posexplode,
    to_date,
)

from tillhouse.models.history import filter_purchases_before
from tillhouse.session import materialize

_DAYS_PER_YEAR = 365.25
# Shape and mean of each distribution; the mean churn probability is expressed as odds.
_INITIAL_PARAMS = {
    "shape": 1.0,
    "mean_rate": 0.02,
    "lapse_shape": 1.0,
    "lapse_odds": 0.05,
}
# A wide normal prior on each log-parameter keeps it finite when the data are uninformative.
_PRIOR_STDDEV = 10.0
# Spacing for numerical derivatives, and the convergence threshold on the step size.
_FINITE_DIFFERENCE_STEP = 0.002
_TOLERANCE = 1e-4
_FIT_TASKS = 16
_SEASON_HARMONICS = 3


def estimate_lifetime_values(
    sales: DataFrame,
    as_of: date,
    horizon_days: int = 365,
    annual_discount_rate: float = 0.1,
) -> DataFrame:
    """Estimate the remaining lifetime value of each customer with a purchase before ``as_of``.

    In addition to ``recency_days``, ``purchase_days`` and ``monetary``, each row has:

    - ``active_probability``: probability that the customer has not churned;
    - ``spend_per_purchase``: expected spend per purchase day;
    - ``horizon_value``: expected spend in the next ``horizon_days``;
    - ``lifetime_value``: total expected future spend, discounted to ``as_of``.
    """
    customers = materialize(build_purchase_histories(sales, as_of))
    fitted = customers.withColumns(
        {name: lit(value) for name, value in fit_model(customers).items()}
    )
    scored = _with_model_terms(fitted).withColumns(
        {
            "active_probability": expr("still_active / (lapse + still_active)"),
            "spend_per_purchase": _credibility_weighted_spend(customers),
            "rate": expr("(shape + repeats) / (scale + age)"),
        }
    )
    daily_spend = expr("active_probability * spend_per_purchase * rate")
    churn_rate = expr("rate * lapse_shape / (lapse_shape + stay_shape + repeats + 1)")
    horizon_factor = _seasonal_factor(sales, as_of, horizon_days) * -expm1(
        -churn_rate * horizon_days
    )
    daily_discount_rate = math.log1p(annual_discount_rate) / _DAYS_PER_YEAR
    return scored.select(
        "customer_id",
        expr("age - age_at_last AS recency_days"),
        expr("repeats + 1 AS purchase_days"),
        "monetary",
        "active_probability",
        "spend_per_purchase",
        (daily_spend * horizon_factor / churn_rate).alias("horizon_value"),
        (daily_spend / (churn_rate + daily_discount_rate)).alias("lifetime_value"),
    )


def build_purchase_histories(sales: DataFrame, as_of: date) -> DataFrame:
    """Aggregate sales to one row per customer. Ages are days since the first purchase."""
    daily_spend = (
        filter_purchases_before(sales, as_of)
        .groupBy("customer_id", to_date("invoice_date").alias("day"))
        .agg(F.sum("amount").alias("spend"))
    )
    return daily_spend.groupBy("customer_id").agg(
        expr("count(*) - 1 AS repeats"),
        expr("datediff(max(day), min(day)) AS age_at_last"),
        datediff(lit(as_of), F.min("day")).alias("age"),
        expr("sum(spend) AS monetary"),
        expr("avg(log1p(spend)) AS log_mean"),
        expr("var_pop(log1p(spend)) AS log_variance"),
    )


def _with_model_terms(df: DataFrame) -> DataFrame:
    """Add the probabilities of churn after the last purchase and of staying active without buying."""
    no_purchase_probability = (
        "pow((scale + age_at_last) / (scale + age), shape + repeats)"
    )
    return (
        df.selectExpr(
            "*", "shape / mean_rate AS scale", "lapse_shape / lapse_odds AS stay_shape"
        )
        .withColumn("lapse", expr("lapse_shape / (lapse_shape + stay_shape + repeats)"))
        .withColumn("still_active", expr(f"(1 - lapse) * {no_purchase_probability}"))
    )


def _log_gamma(z: str) -> str:
    """Return SQL for ln Gamma(z) up to a constant, using Stirling's series shifted for small z."""
    w = f"({z} + 4)"
    correction = f"(1 - (1 - 2 / (7 * {w} * {w})) / (30 * {w} * {w})) / (12 * {w})"
    return f"(({w} - 0.5) * ln{w} - {w} + {correction} - ln(({z}) * ({z} + 1) * ({z} + 2) * ({z} + 3)))"


def _log_rising_factorial(start: str) -> str:
    """Return SQL for ln(start * (start + 1) * ...), with one factor per repeat purchase."""
    return f"({_log_gamma(start + ' + repeats')} - {_log_gamma(start)})"


def fit_model(customers: DataFrame) -> dict[str, float]:
    """Fit MAP parameter estimates to ``build_purchase_histories`` output using Newton's method.

    Customers with identical histories are grouped, so the cost is bounded by the date range. One
    aggregation evaluates the likelihood over the whole finite-difference grid. The search backtracks
    when a step does not improve the fit, and stops when no parameter would change by over 0.01%.
    """
    history_counts = customers.groupBy("repeats", "age_at_last", "age").count()
    # The work is CPU-bound, so use more partitions than the data size would suggest.
    histories = materialize(history_counts.repartition(_FIT_TASKS, "age"))
    prior_mean = np.log(list(_INITIAL_PARAMS.values()))
    offsets = (
        np.array(list(product((-1, 0, 1), repeat=len(prior_mean))))
        * _FINITE_DIFFERENCE_STEP
    )
    centre = (1,) * len(prior_mean)
    log_params = prior_mean
    best_objective = -math.inf
    step = np.zeros_like(prior_mean)
    while best_objective == -math.inf or np.abs(step).max() > _TOLERANCE:
        points = log_params + step + offsets
        log_prior = -(((points - prior_mean) / _PRIOR_STDDEV) ** 2).sum(axis=1) / 2
        objective = (_log_likelihoods(histories, np.exp(points)) + log_prior).reshape(
            (3,) * len(prior_mean)
        )
        if objective[centre] <= best_objective:
            step = step / 4
            continue
        log_params = log_params + step
        best_objective = objective[centre]
        grads = np.gradient(objective, _FINITE_DIFFERENCE_STEP, edge_order=2)
        hessian = [
            [deriv[centre] for deriv in np.gradient(grad, _FINITE_DIFFERENCE_STEP)]
            for grad in grads
        ]
        # Absolute eigenvalues give an ascent direction even where the objective is not concave.
        eigvals, eigvecs = np.linalg.eigh(hessian)
        step = eigvecs @ (
            eigvecs.T @ [grad[centre] for grad in grads] / np.abs(eigvals)
        )
        step /= max(np.abs(step).max(), 1)
    return dict(zip(_INITIAL_PARAMS, np.exp(log_params).tolist(), strict=True))


def _log_likelihoods(histories: DataFrame, points: np.ndarray) -> np.ndarray:
    log_likelihood = expr(
        f"{_log_rising_factorial('shape')} + shape * ln(scale) - (shape + repeats) * ln(scale + age_at_last)"
        f" + {_log_rising_factorial('stay_shape')} - {_log_rising_factorial('lapse_shape + stay_shape')}"
        " + ln(lapse + still_active)"
    )
    param_grid = from_json(lit(json.dumps(points.tolist())), "array<array<double>>")
    trials = histories.select(
        "*", posexplode(param_grid).alias("trial", "point")
    ).withColumns(
        {name: col("point")[index] for index, name in enumerate(_INITIAL_PARAMS)}
    )
    totals = (
        _with_model_terms(trials)
        .groupBy("trial")
        .agg(F.sum(col("count") * log_likelihood))
    )
    totals_by_trial = dict(totals.collect())
    return np.array([totals_by_trial.get(trial, 0.0) for trial in range(len(points))])


def _seasonal_factor(sales: DataFrame, as_of: date, horizon_days: int) -> float:
    """Return the ratio of market-wide seasonal spend over the horizon to the annual average.

    Log daily spend is fitted as a linear trend plus annual Fourier terms. The trend is attributed to
    customer acquisition and excluded. Returns 1.0 unless sales cover every week of the year.
    """
    day_offset = datediff(to_date("invoice_date"), lit(as_of))
    daily_rows = (
        filter_purchases_before(sales, as_of)
        .groupBy(day_offset)
        .agg(log1p(F.sum("amount")))
        .collect()
    )
    days, log_spend = np.array(daily_rows, float).reshape(-1, 2).T
    if len(set(days % _DAYS_PER_YEAR * 52 // _DAYS_PER_YEAR)) < 52 or horizon_days < 1:
        return 1.0

    def fourier_terms(days: np.ndarray) -> np.ndarray:
        angles = (
            np.outer(days, np.arange(1, _SEASON_HARMONICS + 1))
            * math.tau
            / _DAYS_PER_YEAR
        )
        return np.hstack([np.sin(angles), np.cos(angles)])

    design_matrix = np.column_stack([np.ones_like(days), days, fourier_terms(days)])
    weights = np.linalg.lstsq(design_matrix, log_spend, rcond=None)[0][2:]
    horizon_mean, annual_mean = (
        np.exp(fourier_terms(np.arange(n)) @ weights).mean()
        for n in (horizon_days, 365)
    )
    return float(horizon_mean / annual_mean)


def _credibility_weighted_spend(customers: DataFrame) -> Column:
    """Shrink each customer's mean spend towards the global mean, less so with more purchases.

    The global mean's weight, in purchase days, is the ratio of within-customer to between-customer
    variance (Buhlmann and Straub, 1970). Both variances use log spend, so that a few outlier
    invoices cannot mask the differences between customers.
    """
    global_mean, num_customers, total_days, ss_within, ss_between, sum_squared_days = (
        customers.withColumn("days", expr("double(repeats + 1)"))
        .selectExpr(
            "avg(monetary / days)",
            "count(*)",
            "sum(days)",
            "sum(days * log_variance)",
            "sum(days * log_mean * log_mean) - pow(sum(days * log_mean), 2) / sum(days)",
            "sum(days * days)",
        )
        .first()
    )
    if num_customers > 1 and total_days > num_customers:
        var_within = ss_within / (total_days - num_customers)
        var_between = (ss_between - (num_customers - 1) * var_within) / (
            total_days - sum_squared_days / total_days
        )
        if var_between > 0:
            prior_days = var_within / var_between
            return (col("monetary") + prior_days * global_mean) / (
                col("repeats") + 1 + prior_days
            )
    return lit(global_mean).cast("double")
