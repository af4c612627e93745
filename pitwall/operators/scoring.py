"""Batch scoring: model predictions where a model is published, heuristics otherwise.

Every scored table carries a ``source`` column, ``model`` or
``heuristic``.  Scoring is a narrow projection (or ``PipelineModel``
transform) over the feature rows: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.formulas import clamp


def optimal_stint_length_expr(r1, r2, r3, threshold: float = 0.2) -> F.Column:
    """20 when the mean sector rate is not positive, else ``floor(threshold/r)`` within [5, 30]."""
    r = (r1 + r2 + r3) / 3.0
    return F.when(r <= 0, F.lit(20)).otherwise(
        F.least(F.lit(30), F.greatest(F.lit(5), F.floor(F.lit(threshold) / r)))
    ).cast("int")


def optimal_stint_length(rates: DataFrame, threshold: float = 0.2, cols=("degradation_s1", "degradation_s2", "degradation_s3")) -> DataFrame:
    """Per stint: the optimal stint length from its three sector degradation rates."""
    a, b, c = (F.col(x) for x in cols)
    return rates.select("track", "number", "start_row_ord", optimal_stint_length_expr(a, b, c, threshold).alias("optimal_stint_length"))


# Predictions used when no tire model is available.
DEFAULT_TIRE_RATES = {"degradation_s1": 0.05, "degradation_s2": 0.05, "degradation_s3": 0.05, "grip_loss_rate": 0.1}

# Class probabilities used when no strategy model is available.
DEFAULT_STRATEGY_PROBABILITIES = {"early": 0.2, "middle": 0.4, "late": 0.2, "undercut": 0.1, "overcut": 0.1}


def clamp_prediction(c: F.Column, lo: float, hi: float) -> F.Column:
    return clamp(c, lo, hi)
