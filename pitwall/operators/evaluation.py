"""Plausibility checks of scored tables and seeded evaluation samples.

Each check is a single aggregate over a scored table, so only one small
row reaches the driver.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.formulas import share
from pitwall.operators.race import STRATEGIES


def seeded_hash(seed: int, *cols) -> F.Column:
    """A 64-bit hash of the seed and key columns: a repeatable pseudo-random order."""
    return F.xxhash64(F.lit(seed), *cols)


def evaluation_sample(rows: DataFrame, n: int = 5, seed: int = 42, group: str = "track", key: str = "row_ord") -> DataFrame:
    """Per group, the ``n`` rows with the least seeded hash of the key (all rows of small groups).

    ``row_number() <= n`` lets Spark apply a partial per-partition limit
    before the shuffle, so a huge group never reaches one task whole.
    """
    w = Window.partitionBy(group).orderBy(seeded_hash(seed, F.col(key)), F.col(key))
    return rows.select(group, key).withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= n).drop("_rk")


def evaluate_tire(stints: DataFrame, lengths: DataFrame) -> DataFrame:
    """Share of stints with plausible sector rates and stint lengths."""
    j = stints.join(lengths, ["track", "number", "start_row_ord"], "left")
    in_range = [F.col(f"degradation_s{i}").between(0.01, 0.5).cast("int") for i in (1, 2, 3)]
    ok_rates = F.coalesce(in_range[0], F.lit(0)) + F.coalesce(in_range[1], F.lit(0)) + F.coalesce(in_range[2], F.lit(0))
    return j.agg(
        F.count("*").alias("rows"),
        F.count_distinct("track").alias("tracks"),
        F.avg(F.when(ok_rates >= 2, 1.0).otherwise(0.0)).alias("valid_rate_share"),
        share(F.col("optimal_stint_length").between(5, 30)).alias("valid_length_share"),
    )


def evaluate_fuel(scored: DataFrame, col: str = "predicted_fuel") -> DataFrame:
    """Count, plausible share, mean, spread and range of fuel predictions."""
    p = F.col(col)
    return scored.agg(
        F.count("*").alias("rows"),
        share(p.between(1.5, 4.0)).alias("valid_share"),
        F.avg(p).alias("mean"),
        F.stddev_pop(p).alias("std"),
        F.min(p).alias("min"),
        F.max(p).alias("max"),
    )


def evaluate_weather(scored: DataFrame, col: str = "impact") -> DataFrame:
    """Count, plausible share, mean and spread of weather impact scores."""
    p = F.col(col)
    return scored.agg(
        F.count("*").alias("rows"),
        share(p.between(-5.0, 5.0)).alias("valid_share"),
        F.avg(p).alias("mean"),
        (F.max(p) - F.min(p)).alias("spread"),
    )


def evaluate_strategy(scored: DataFrame, label: str = "strategy", probabilities: str = "probabilities") -> DataFrame:
    """Count per predicted class, with overall validity (known label + probabilities in [0, 1])."""
    known = F.col(label).isin(STRATEGIES).cast("double")
    probs_ok = F.when(
        F.forall(F.map_values(F.col(probabilities)), lambda v: (v >= 0) & (v <= 1)), 1.0
    ).otherwise(0.0)
    per_row = scored.select(label, known.alias("_k"), probs_ok.alias("_p"))
    counts = per_row.groupBy(label).agg(F.count("*").alias("rows"), F.sum("_k").alias("_k"), F.sum("_p").alias("_p"))
    # one row per class: the overall shares are sums over this tiny table
    everything = Window.partitionBy(F.lit(1))
    total = F.sum("rows").over(everything)
    known_share = F.sum("_k").over(everything) / total
    prob_share = F.sum("_p").over(everything) / total
    return counts.select(
        label,
        "rows",
        (known_share + 0.5 * prob_share).alias("validity"),
        known_share.alias("known_share"),
        prob_share.alias("prob_share"),
    )


def no_model_probabilities(probs: dict[str, float]) -> F.Column:
    return F.create_map(*[x for k, v in probs.items() for x in (F.lit(k), F.lit(float(v)))])


def grade(metric: str, value: F.Column) -> F.Column:
    """Grade a holdout score: accuracy > 0.8 / 0.6, R-squared > 0.7 / 0.5."""
    good, fair = (0.8, 0.6) if metric == "accuracy" else (0.7, 0.5)
    return F.when(value.isNull(), "FAILED").when(value > good, "GOOD").when(value > fair, "FAIR").otherwise("POOR")


def scorecard(holdout: DataFrame) -> DataFrame:
    """Grade each (model, target) from scored holdout rows.

    ``holdout`` has model, target, metric ('r2' or 'accuracy'), label and
    prediction columns; one row without a label stands for an untrained
    model, which is graded FAILED.  R-squared = 1 - SSE/SST and accuracy are one
    grouped aggregate.
    """
    agg = holdout.groupBy("model", "target", "metric").agg(
        F.count("label").alias("rows"),
        F.sum((F.col("label") - F.col("prediction")) ** 2).alias("_sse"),
        F.var_pop("label").alias("_var"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("_acc"),
    )
    value = F.when(
        F.col("metric") == "accuracy", F.col("_acc")
    ).otherwise(1.0 - F.try_divide(F.col("_sse"), F.col("_var") * F.col("rows")))
    scored = agg.withColumn("value", value)
    graded = scored.withColumn(
        "grade",
        F.when(F.col("value").isNull(), "FAILED")
        .when(F.col("metric") == "accuracy", grade("accuracy", F.col("value")))
        .otherwise(grade("r2", F.col("value"))),
    )
    # one row per (model, target): the summary is a window over this tiny table
    summary = graded.withColumn(
        "success_share", F.avg((F.col("grade") != "FAILED").cast("double")).over(Window.partitionBy(F.lit(1)))
    )
    overall = (
        F.when(F.col("success_share") >= 0.8, "EXCELLENT").when(F.col("success_share") >= 0.6, "GOOD").otherwise(
            "NEEDS IMPROVEMENT"
        )
    )
    return summary.select(
        "model", "target", "metric", "rows", "value", "grade", "success_share", overall.alias("overall")
    )
