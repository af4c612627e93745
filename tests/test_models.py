"""Model properties: forests learn a planted signal, survive save and load, and report sane outputs."""

import os
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from pitwall.operators import modeling
from pitwall.operators.modeling import (
    ForestParams,
    encode_labels,
    feature_importance_rows,
    holdout_split,
    standardize_features,
    train_classifier,
    train_regressors,
)

SMALL = ForestParams(num_trees=10, max_depth=4)


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows: y depends on x1 only; x2 is noise; two tracks.
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        x1, x2 = rnd.uniform(0, 10), rnd.uniform(0, 10)
        y = 2.0 * x1 + rnd.gauss(0, 0.5)
        label = "early" if x1 > 6 else ("late" if x1 < 3 else "middle")
        rows.append((i, "a" if i % 2 else "b", x1, x2, y, label))
    return spark.createDataFrame(rows, "row_ord bigint, track string, x1 double, x2 double, y double, strategy string")


def test_regressor_beats_constant_and_reloads(spark, planted, tmp_path):
    res = train_regressors("planted", planted, ["x1", "x2"], ["y"], ["row_ord"], SMALL)
    assert res.status == "trained"
    test_r2 = [m["value"] for m in res.metrics if m["split"] == "test"][0]
    assert test_r2 > 0.8
    path = str(tmp_path / "m")
    res.model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = res.model.transform(planted).select("row_ord", "pred_y").orderBy("row_ord").collect()
    b = again.transform(planted).select("row_ord", "pred_y").orderBy("row_ord").collect()
    assert a == b
    imps = feature_importance_rows("planted", res.model, res.features)
    assert sum(r[2] for r in imps) == pytest.approx(1.0)
    assert imps[0][1] == "x1"


def test_training_uses_every_core(spark, planted):
    one = planted.coalesce(1)
    for res in (
        train_regressors("planted", one, ["x1", "x2"], ["y"], ["row_ord"], SMALL),
        train_classifier("planted", one, ["x1", "x2"], "strategy", ["row_ord"], SMALL),
    ):
        shares = res.holdout.select(F.spark_partition_id()).distinct().count()
        assert shares == spark.sparkContext.defaultParallelism > 1


def test_classifier_probabilities(spark, planted):
    res = train_classifier("planted", planted, ["x1", "x2"], "strategy", ["row_ord"], SMALL)
    assert res.status == "trained"
    acc = [m["value"] for m in res.metrics if m["split"] == "test"][0]
    assert acc > 0.7
    from pyspark.ml.functions import vector_to_array

    probs = res.model.transform(planted).select(F.aggregate(vector_to_array("probability"), F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in probs.collect())


def test_too_little_data(spark, planted):
    res = train_regressors("planted", planted.limit(5), ["x1"], ["y"], ["row_ord"], SMALL)
    assert res.status == "insufficient_data" and res.model is None


def test_stratified_split_counts(spark, planted):
    split = holdout_split(planted, ["row_ord"], seed=42, stratify="strategy")
    assert split.count() == planted.count()
    per = split.groupBy("strategy").agg(F.count("*").alias("n"), F.sum((F.col("split") == "test").cast("int")).alias("t")).collect()
    for r in per:
        assert abs(r.t - round(0.2 * r.n)) <= 1
    again = holdout_split(planted, ["row_ord"], seed=42, stratify="strategy")
    assert sorted(split.select("row_ord", "split").collect()) == sorted(again.select("row_ord", "split").collect())


def test_unstratified_split_is_repeatable(spark, planted):
    a = holdout_split(planted, ["row_ord"], seed=1).select("row_ord", "split").collect()
    b = holdout_split(planted, ["row_ord"], seed=1).select("row_ord", "split").collect()
    assert sorted(a) == sorted(b)
    share = sum(r.split == "test" for r in a) / len(a)
    assert 0.1 < share < 0.3


def test_standardize_and_encode(spark, planted):
    z = standardize_features(planted, ["x1", "x2"], ["y"])
    stats = z.agg(F.avg("x1").alias("m"), F.stddev_pop("x1").alias("s")).collect()[0]
    assert stats.m == pytest.approx(0.0, abs=1e-9) and stats.s == pytest.approx(1.0)
    enc = {r.strategy: r.label_index for r in encode_labels(planted).collect()}
    assert enc == {"early": 0, "late": 1, "middle": 2}


@pytest.fixture()
def trained(monkeypatch):
    """Names of the models trained since; small forests from a single track up."""
    from pitwall.plans import models

    names, train = [], models.train_one

    def note(name, data, *args):
        names.append(name)
        return train(name, data, *args)

    monkeypatch.setattr(models, "train_one", note)
    monkeypatch.setattr(models.refresh_models, "__defaults__", (models.MODELS, SMALL, 1, False, None))
    return names


def test_models_are_trained_again_only_when_their_rows_change(spark, tmp_path, trained):
    from pitwall.plans import jobs, models

    tables, store = jobs.race_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")), str(tmp_path / "store")
    run = lambda t: {r.model: r.action for r in models.refresh_models(spark, t, store, ["strategy", "fuel"]).collect()}
    assert run(tables) == {"strategy": "trained", "fuel": "trained"}
    # other files, other order, same rows
    shuffled = models.RaceTables(*[t.repartition(5) for t in vars(tables).values()])
    assert run(shuffled) == {"strategy": "reused", "fuel": "reused"} and len(trained) == 2
    # one result changes: the fuel model's rows don't
    late = F.when(F.col("row_ord") == tables.results.agg(F.min("row_ord")).first()[0], 99).otherwise(F.col("laps"))
    moved = models.RaceTables(**{**vars(tables), "results": tables.results.withColumn("laps", late)})
    assert run(moved) == {"strategy": "trained", "fuel": "reused"}
    assert trained == ["strategy", "fuel", "strategy"]


def test_scoring_uses_the_published_model(spark, tmp_path, trained):
    from pitwall.plans import models

    root, store = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), str(tmp_path / "store")
    assert models.published_models(spark, root, ["weather"], store)["weather"] is not None
    assert models.published_models(spark, root, ["weather"], store)["weather"] is not None
    assert trained == ["weather"] and models.load_model(spark, store, "tire") is None


def test_states_tell_rounding_from_changes(spark):
    from pitwall.sources.versions import row_states, same_rows

    rows = [("a", i, i / 7) for i in range(1000)] + [("b", 5000, None)]
    state = lambda r: row_states(spark.createDataFrame(r, "track string, id long, x double"), ["id"], ["x"])
    assert same_rows(state(rows), state([(t, i, x and x * (1 + 1e-15)) for t, i, x in rows[::-1]]))
    for changed in (rows[:-1], rows + rows[:1], rows[1:] + [("a", 0, 1e-3)], rows[2:] + [("a", 0, 1 / 7), ("a", 1, 0.0)]):
        assert not same_rows(state(rows), state(changed))


def test_jobs_train_full_forests():
    from pitwall.plans import models

    assert (models.JOB_FOREST.num_trees, models.MIN_TRACKS) == (100, 2)


def test_untrained_models_count_as_failed(spark):
    from pitwall.operators.evaluation import scorecard

    rows = [("tire", "a", "r2", float(i), float(i)) for i in range(5)] + [("fuel", None, "r2", None, None)]
    got = {r.model: r for r in scorecard(spark.createDataFrame(rows, "model string, target string, metric string, label double, prediction double")).collect()}
    assert got["fuel"].grade == "FAILED" and got["fuel"].rows == 0 and got["tire"].success_share == 0.5


def test_unseen_cars_are_held_out_whole(spark, tmp_path):
    from pitwall.plans import jobs, models

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = models.tire_unseen_cars(spark, root, str(tmp_path), SMALL).collect()
    stints = {(r.track, r.number): r.n for r in jobs.stint_features(spark, root).groupBy("track", "number").agg(F.count("*").alias("n")).collect()}
    assert {(r.track, r.number): r.stints for r in rows} == stints
    tested = [r for r in rows if r.split == "test"]
    assert abs(len(tested) - 0.2 * len(rows)) <= 1
    assert any(r.error_s1 is not None for r in tested) and all(r.error_s1 is None for r in rows if r.split == "train")
    assert all(0 <= r.error_grip <= 1 and r.error_s1 <= 0.5 for r in tested if r.error_s1 is not None)
    stored = spark.read.json(f"{tmp_path}/metrics")
    assert stored.where("split = 'test'").count() == 4


def test_every_weather_row_is_scored(spark, tmp_path, monkeypatch):
    from pitwall.plans import models

    root, store = os.path.join(os.environ["TEST_DATA_DIR"], "odd"), str(tmp_path / "store")
    weather = spark.read.parquet(f"{root}/weather.parquet")
    monkeypatch.setitem(models.TRAINING, "weather", (*models.TRAINING["weather"][:3], 10**9))
    rows = models.score_weather_observations(spark, root, store).collect()
    assert len(rows) == weather.count() and {r.source for r in rows} == {"heuristic"}
    assert all(r.impact == r.heuristic_impact for r in rows)


def test_report_lists_all_models(spark, tmp_path, trained):
    from pitwall.plans import models

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = {r.model: r for r in models.evaluation_report(spark, root, str(tmp_path)).collect()}
    assert set(rows) == {"tire_degradation", "fuel_consumption", "pit_strategy", "weather_impact"}
    for r in rows.values():
        assert (r.status == "failed") == (r.measure is None)
        assert r.needs_work == (r.measure is None or (r.target is not None and r.measure < r.target))
    assert rows["weather_impact"].measure is not None and spark.read.json(f"{tmp_path}/report").count() == 4
    assert sorted(trained) == ["fuel", "strategy", "tire", "weather"]
    # the held-out predictions and the models are kept, so nothing is trained for these
    grades = {r.model for r in models.model_scorecard(spark, root, str(tmp_path)).collect()}
    ranks = {r.model for r in models.feature_importance(spark, root, str(tmp_path)).collect()}
    assert grades == ranks == set(models.MODELS) and len(trained) == 4


def test_forests_that_grow_together_share_the_cores(spark):
    rows = spark.range(400)
    cores = spark.sparkContext.defaultParallelism
    assert modeling.spread(rows, ["id"], 400).rdd.getNumPartitions() == cores
    assert modeling.spread(rows, ["id"], 400, forests=cores).rdd.getNumPartitions() == 1
    assert modeling.spread(rows, ["id"], 3 * modeling.SHARE_ROWS, forests=cores).rdd.getNumPartitions() == 3


def test_large_forests_grow_in_groves(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(400)
    monkeypatch.setattr(modeling, "GROVE_ROWS", 400)
    assert modeling.spread(rows, ["id"], 400).rdd.getNumPartitions() == 1
    assert modeling.groves(400, cores) == cores and modeling.groves(399, cores) == 1
    data = rows.selectExpr("id", "'t' AS track", "CAST(id % 20 AS double) AS a", "CAST(id % 3 AS double) AS b", "2D * (id % 20) AS y")
    res = modeling.train_regressors("planted", data, ["a", "b"], ["y"], ["id"], ForestParams(num_trees=cores + 1, max_depth=6))
    forests = modeling.forest_stages(res.model)
    assert len(forests) == cores and sum(f.getNumTrees for f in forests) == cores + 1
    scored = res.model.transform(res.holdout)
    assert [c for c in scored.columns if c.startswith("pred_")] == ["pred_y"]
    assert all(m["value"] > 0.9 for m in res.metrics)
    imps = {r[1]: r[2] for r in feature_importance_rows("planted", res.model, res.features)}
    assert imps["a"] > 0.9 and abs(sum(imps.values()) - 1) < 1e-9


def test_large_tables_are_scored_on_every_core(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(modeling, "GROVE_ROWS", 400)
    data = spark.range(400).selectExpr("id", "'t' AS track", "CAST(id % 20 AS double) AS a", "2D * (id % 20) AS y", "IF(id % 20 < 9, 'low', 'high') AS kind")
    small = ForestParams(num_trees=2, max_depth=3)
    for res in (
        modeling.train_regressors("planted", data, ["a"], ["y"], ["id"], small),
        modeling.train_classifier("planted", data, ["a"], "kind", ["id"], small),
    ):
        assert res.holdout.rdd.getNumPartitions() == cores and res.holdout.count() > 0
