"""Model training with MLlib: standardization, seeded splits, forests, importances.

Training data stays distributed end to end: statistics for scaling are one
aggregate, the split is a hash of the row key, and the forests are MLlib's
distributed tree learners.  Only fitted parameters and a handful of metric
values reach the driver.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass, field
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.evaluation import seeded_hash

SEED = 42
HIST_BINS_SHIFT = 52  # 2^12 hash bins for the stratified split


@dataclass
class ForestParams:
    """Forest settings; every forest uses a fixed seed so runs repeat."""

    num_trees: int = 100
    max_depth: int = 10
    seed: int = SEED
    max_bins: int = 32
    extra: dict = field(default_factory=dict)


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with every feature and label present (NULL or NaN drops the row)."""
    cond = None
    for c in columns:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def scaling_stage(train: DataFrame, features: list[str], suffix: str = "_z") -> SQLTransformer:
    """A fitted standardization stage: centre each feature, divide by its population spread.

    One aggregate computes all means and spreads; a constant feature maps to 0.
    The stage is a plain SQL projection, so it persists inside the pipeline.
    """
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    stats = train.agg(*aggs).first()
    exprs = []
    for c in features:
        m = stats[f"m_{c}"] or 0.0
        s = stats[f"s_{c}"] or 0.0
        if s > 0:
            exprs.append(f"(`{c}` - ({m!r})) / ({s!r}) AS `{c}{suffix}`")
        else:
            exprs.append(f"CAST(0.0 AS DOUBLE) AS `{c}{suffix}`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")


def standardize_features(df: DataFrame, features: list[str], labels: list[str]) -> DataFrame:
    """Drop incomplete rows and scale each feature to zero mean and unit population spread."""
    rows = complete_rows(df, features + labels)
    scaled = scaling_stage(rows, features).transform(rows)
    keep = [c for c in rows.columns if c not in features]
    return scaled.select(*keep, *[F.col(f"{c}_z").alias(c) for c in features])


def holdout_split(
    df: DataFrame, key: list[str], seed: int = SEED, test_share: float = 0.2, stratify: str | None = None
) -> DataFrame:
    """Seeded train/test split: adds ``split`` = 'train' or 'test'.

    Unstratified, a row is a test row when its seeded hash falls in the
    lowest ``test_share`` of the hash range.  Stratified, each label gets
    exactly ``round(test_share * count)`` test rows: the rows' hashes are
    counted in 4096 bins per label, the bin holding the cut is found from
    cumulative bin counts, and only the rows of that one bin are ranked.
    No task ever holds a whole label.
    """
    h = seeded_hash(seed, *[F.col(k) for k in key])
    if stratify is None:
        frac = (F.shiftrightunsigned(h, 11).cast("double")) / float(2**53)
        return df.withColumn("split", F.when(frac < test_share, "test").otherwise("train"))
    d = df.withColumn("_h", h).withColumn("_bin", F.shiftright(F.col("_h"), HIST_BINS_SHIFT))
    bins = d.groupBy(stratify, "_bin").agg(F.count("*").alias("_c"))
    lbl = Window.partitionBy(stratify)
    cum = bins.withColumns(
        {
            "_total": F.sum("_c").over(lbl),
            "_before": F.coalesce(
                F.sum("_c").over(lbl.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
        }
    ).withColumn("_k", F.round(F.col("_total") * test_share).cast("bigint"))
    plan = cum.select(stratify, "_bin", "_before", "_c", "_k")
    j = d.join(plan, [stratify, "_bin"], "inner")
    inside = F.row_number().over(Window.partitionBy(stratify, "_bin").orderBy("_h", *key))
    boundary = (F.col("_before") < F.col("_k")) & (F.col("_before") + F.col("_c") > F.col("_k"))
    j = j.withColumn("_rk", F.when(boundary, inside))
    test = (F.col("_before") + F.col("_c") <= F.col("_k")) | (boundary & (F.col("_before") + F.col("_rk") <= F.col("_k")))
    return j.withColumn("split", F.when(test, "test").otherwise("train")).drop("_h", "_bin", "_before", "_c", "_k", "_rk")


def holdout_groups(df: DataFrame, group: list[str], seed: int = SEED, test_share: float = 0.2) -> DataFrame:
    """Each group of ``df`` once with its ``split``: ``round(test_share * groups)`` whole groups are 'test'."""
    groups = df.select(*group).distinct().withColumn("_every", F.lit(1))
    return holdout_split(groups, group, seed, test_share, stratify="_every").drop("_every")


def encode_labels(df: DataFrame, label: str = "strategy") -> DataFrame:
    """Alphabetical 0-based index and row count of each label present."""
    counts = df.groupBy(label).agg(F.count("*").alias("rows"))
    # one row per distinct label: a handful of rows, ranked in one small task
    idx = F.dense_rank().over(Window.orderBy(label)) - 1
    return counts.select(label, idx.cast("int").alias("label_index"), "rows")


def _assembler(features: list[str], suffix: str = "_z") -> VectorAssembler:
    return VectorAssembler(inputCols=[f"{c}{suffix}" for c in features], outputCol="features", handleInvalid="keep")


def fit_regressors(train: DataFrame, features: list[str], labels: list[str], params: ForestParams, groves: int = 1) -> PipelineModel:
    """One scaling of the features and a forest per label; the forests grow at the same time.

    With several ``groves``, the trees of a forest are dealt to that many
    smaller forests that also grow at the same time, and its prediction is the
    mean over all trees.
    """
    scaling, assembler = scaling_stage(train, features), _assembler(features)
    rows = assembler.transform(scaling.transform(train)).select("features", *labels)
    groves = min(groves, params.num_trees)
    trees = [params.num_trees // groves + (i < params.num_trees % groves) for i in range(groves)]
    forests = [
        RandomForestRegressor(
            featuresCol="features",
            labelCol=lab,
            predictionCol=f"pred_{lab}" if groves == 1 else f"pred_{lab}_{i}",
            numTrees=n,
            maxDepth=params.max_depth,
            maxBins=params.max_bins,
            featureSubsetStrategy="all",
            # partitions draw their rows by the seeds that follow
            seed=params.seed + 1_000_003 * i,
            **params.extra,
        )
        for lab in labels
        for i, n in enumerate(trees)
    ]
    # one wrapped function per thread, as each wrapper carries its own copy of the caller's job properties
    fits = [inheritable_thread_target(train.sparkSession)(functools.partial(forest.fit, rows)) for forest in forests]
    with ThreadPool(len(fits)) as pool:
        grown = pool.map(lambda fit: fit(), fits)
    return PipelineModel([scaling, assembler, *grown, *([_mean_of_groves(labels, trees)] if groves > 1 else [])])


def _mean_of_groves(labels: list[str], trees: list[int]) -> SQLTransformer:
    """Replaces the predictions of each label's groves by their mean, weighted by their ``trees``."""
    parts = [f"`pred_{lab}_{i}`" for lab in labels for i in range(len(trees))]
    means = [f"({' + '.join(f'{n} * `pred_{lab}_{i}`' for i, n in enumerate(trees))}) / {sum(trees)}D AS `pred_{lab}`" for lab in labels]
    return SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(parts)}), {', '.join(means)} FROM __THIS__")


def classification_pipeline(train: DataFrame, features: list[str], label: str, params: ForestParams) -> Pipeline:
    indexer = StringIndexer(inputCol=label, outputCol="label_idx", stringOrderType="alphabetAsc", handleInvalid="keep")
    labels = sorted(r[0] for r in train.select(label).distinct().collect())
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol="label_idx",
        predictionCol="pred_idx",
        probabilityCol="probability",
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        featureSubsetStrategy="sqrt",
        seed=params.seed,
    )
    back = IndexToString(inputCol="pred_idx", outputCol=f"pred_{label}", labels=labels)
    return Pipeline(stages=[scaling_stage(train, features), _assembler(features), indexer, forest, back])


@dataclass
class TrainResult:
    name: str
    status: str
    model: PipelineModel | None
    metrics: list[dict]
    features: list[str]
    rows: int = 0
    tracks: int = 0
    holdout: DataFrame | None = None
    """The rows kept out of training."""
    data: DataFrame | None = None
    """The whole training table, incomplete rows included."""


#: Most rows of a training table in one partition, however few cores a forest has.
SHARE_ROWS = 500_000
#: From so many rows on, cores grow different trees instead of sharing each tree's rows.
GROVE_ROWS = 10_000


def spread(rows: DataFrame, key: list[str], count: int, forests: int = 1) -> DataFrame:
    """The ``count`` rows in equal shares, each in the order of its keys.

    A training table is small beside the tables it comes from and often
    arrives in a single partition, on which a forest would grow with one core.
    But each share moves statistics of its own for every node of every tree.
    So only the small trees of a small table get a share for each core that a
    forest has to itself; larger tables are cut as far as :data:`SHARE_ROWS`
    asks, and :func:`groves` keeps the other cores busy.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    shares = math.ceil(count / SHARE_ROWS) if count >= GROVE_ROWS else math.ceil(cores / forests)
    return rows.repartitionByRange(shares, *key).sortWithinPartitions(*key)


def shared_out(rows: DataFrame) -> DataFrame:
    """Rows of a training table dealt to all cores, for scoring.

    Forests grow on few shares of the rows; a model scored on those would leave
    most cores idle while every tree is asked about every row.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def groves(count: int, cores: int, forests: int = 1) -> int:
    """How many parts of a forest grow at the same time on ``count`` rows, so that ``forests`` of them use all cores."""
    return math.ceil(cores / (forests * math.ceil(count / SHARE_ROWS))) if count >= GROVE_ROWS else 1


def _counts(df: DataFrame) -> tuple[int, int]:
    r = df.agg(F.count("*").alias("n"), F.count_distinct("track").alias("t")).first()
    return int(r["n"]), int(r["t"])


def train_regressors(
    name: str,
    data: DataFrame,
    features: list[str],
    labels: list[str],
    key: list[str],
    params: ForestParams,
    min_rows: int = 10,
    min_tracks: int = 1,
) -> TrainResult:
    """Fit one forest per label on the training split; report train and test R-squared per label.

    A label that never varies is learned like any other; it has no R-squared.
    Rows that already have a ``split`` ('train' or 'test') keep it.
    """
    rows = complete_rows(data, features + labels)
    n, t = _counts(rows)
    if n < min_rows or t < min_tracks:
        return TrainResult(name, "insufficient_data", None, [], features, n, t)
    split = spread(rows if "split" in rows.columns else holdout_split(rows, key, seed=params.seed), key, n, len(labels)).checkpoint(eager=True)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    if train.isEmpty():
        return TrainResult(name, "insufficient_data", None, [], features, n, t)
    tested = not test.isEmpty()
    cores = data.sparkSession.sparkContext.defaultParallelism
    model = fit_regressors(train, features, labels, params, groves(n, cores, len(labels)))
    metrics, test = [], shared_out(test)
    for part, df in (("train", shared_out(train)), ("test", test)):
        # stored, as each label has an evaluation of its own and would ask all trees again
        scored = model.transform(df).select(*labels, *[f"pred_{lab}" for lab in labels]).checkpoint(eager=True)
        for lab in labels:
            ev = RegressionEvaluator(labelCol=lab, predictionCol=f"pred_{lab}", metricName="r2")
            value = float(ev.evaluate(scored)) if part == "train" or tested else None
            value = None if value is None or not math.isfinite(value) else value
            metrics.append({"model": name, "target": lab, "split": part, "metric": "r2", "value": value})
    return TrainResult(name, "trained", model, metrics, features, n, t, test)


def train_classifier(
    name: str,
    data: DataFrame,
    features: list[str],
    label: str,
    key: list[str],
    params: ForestParams,
    min_rows: int = 10,
    min_tracks: int = 1,
) -> TrainResult:
    """Fit a forest classifier on a split stratified by label; report accuracy."""
    rows = complete_rows(data, features).where(F.col(label).isNotNull())
    n, t = _counts(rows)
    if n < min_rows or t < min_tracks:
        return TrainResult(name, "insufficient_data", None, [], features, n, t)
    split = spread(holdout_split(rows, key, seed=params.seed, stratify=label), key, n).checkpoint(eager=True)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = classification_pipeline(train, features, label, params).fit(train)
    metrics, test = [], shared_out(test)
    for part, df in (("train", shared_out(train)), ("test", test)):
        scored = model.transform(df)
        ev = MulticlassClassificationEvaluator(labelCol="label_idx", predictionCol="pred_idx", metricName="accuracy")
        value = float(ev.evaluate(scored)) if part == "train" or df.take(1) else None
        metrics.append({"model": name, "target": label, "split": part, "metric": "accuracy", "value": value})
    return TrainResult(name, "trained", model, metrics, features, n, t, test)


def forest_stages(model: PipelineModel):
    from pyspark.ml.classification import RandomForestClassificationModel
    from pyspark.ml.regression import RandomForestRegressionModel

    return [s for s in model.stages if isinstance(s, (RandomForestRegressionModel, RandomForestClassificationModel))]


def feature_importance_rows(name: str, model: PipelineModel | None, features: list[str]) -> list[tuple]:
    """(model, feature, importance, rank) rows; for several forests the mean importance over their trees."""
    if model is None:
        return []
    forests = forest_stages(model)
    trees = sum(f.getNumTrees for f in forests)
    imps = [0.0] * len(features)
    for f in forests:
        v = f.featureImportances.toArray()
        for i in range(len(imps)):
            imps[i] += float(v[i]) * f.getNumTrees / trees
    order = sorted(range(len(imps)), key=lambda i: (-imps[i], features[i]))
    return [(name, features[i], imps[i], r + 1) for r, i in enumerate(order)]
