"""Training, publishing and batch scoring of the four models.

A published model keeps the state of the rows it was trained on.  Scoring jobs
compare it with the tables they are given: a model is trained again when its
training rows changed, and only then (:func:`refresh_models`).  One failing
model does not stop the others.  Scoring jobs mark each prediction with
``source`` = ``model`` or ``heuristic`` (no model can be trained).
"""

from __future__ import annotations

import functools
import hashlib
import traceback
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.formulas import clamp, share
from pitwall.operators import datasets as D
from pitwall.operators.cleaning import CAR
from pitwall.operators.evaluation import no_model_probabilities, scorecard
from pitwall.operators.modeling import (
    ForestParams,
    TrainResult,
    complete_rows,
    feature_importance_rows,
    holdout_groups,
    train_classifier,
    train_regressors,
)
from pitwall.operators.scoring import DEFAULT_STRATEGY_PROBABILITIES, DEFAULT_TIRE_RATES
from pitwall.operators.features import RaceTables
from pitwall.plans import jobs, registry
from pitwall.plans.jobs import race_tables
from pitwall.plans.registry import load_model
from pitwall.session import exists, materialize, run_dir, shared_dir
from pitwall.sources.tables import read_table
from pitwall.sources.vehicle_laps import read_vehicle_laps, refresh_vehicle_laps
from pitwall.sources.versions import data_version, row_states, same_rows, track_states

MODELS = ["tire", "fuel", "strategy", "weather"]

# Forests of the batch jobs.
JOB_FOREST = ForestParams()
# Fewest tracks a model is trained on; the fuel model also learns from one.
MIN_TRACKS = 2

HOLDOUT_SCHEMA = "model string, target string, metric string, label double, prediction double"

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("rows", T.LongType()),
        T.StructField("tracks", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


# model -> key, features, labels and fewest rows of its training set
TRAINING = {
    "tire": (["track", "number", "start_row_ord"], D.TIRE_FEATURES, D.TIRE_LABELS, 10),
    "fuel": (["track", "vehicle_id", "lap"], D.FUEL_FEATURES, [D.FUEL_LABEL], 10),
    "strategy": (["row_ord"], D.STRATEGY_FEATURES, [D.STRATEGY_LABEL], 10),
    "weather": (["row_ord"], D.WEATHER_FEATURES, [D.WEATHER_LABEL], 15),
}


def training_set(t: RaceTables, name: str) -> DataFrame:
    """The training table of a model; every builder starts from the timing table."""
    return {
        "tire": lambda: D.tire_training_set(t.laps, t.telemetry, t.weather),
        "fuel": lambda: D.fuel_training_set(t.laps, t.telemetry),
        "strategy": lambda: D.strategy_training_set(t.results, t.laps, t.weather),
        "weather": lambda: D.weather_training_set(t.laps, t.weather, t.telemetry, t.calendar),
    }[name]()


def _persisted(df: DataFrame) -> DataFrame:
    """Cut the (long) feature lineage once, in the shared checkpoint folder."""
    return df.checkpoint(eager=True)


def least_tracks(name: str, min_tracks: int = MIN_TRACKS) -> int:
    return 1 if name == "fuel" else min_tracks


def train_one(name: str, data: DataFrame, params: ForestParams = JOB_FOREST, min_tracks: int = MIN_TRACKS) -> TrainResult:
    key, features, labels, min_rows = TRAINING[name]
    limits = (min_rows, least_tracks(name, min_tracks))
    if name == "strategy":
        return train_classifier(name, data, features, labels[0], key, params, *limits)
    if name == "tire":
        # stints of a car overlap, so whole cars are held out
        data = data.join(holdout_groups(data, CAR, params.seed), CAR)
    return train_regressors(name, data, features, labels, key, params, *limits)


def _metric_rows(res: TrainResult, error: str | None = None) -> list[tuple]:
    if not res.metrics:
        return [(res.name, res.status, None, None, None, None, res.rows, res.tracks, error)]
    return [
        (m["model"], res.status, m["target"], m["split"], m["metric"], m["value"], res.rows, res.tracks, error)
        for m in res.metrics
    ]


def holdout_predictions(name: str, res: TrainResult) -> DataFrame:
    """Labels and predictions of the rows kept out of training, per target."""
    scored = res.model.transform(res.holdout)
    if name == "strategy":
        pairs = [(D.STRATEGY_LABEL, "accuracy", F.col("label_idx"), F.col("pred_idx"))]
    else:
        pairs = [(lab, "r2", F.col(lab), F.col(f"pred_{lab}")) for lab in TRAINING[name][2]]
    columns = "model", "target", "metric", "label", "prediction"
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("model"), F.lit(t).alias("target"), F.lit(m).alias("metric"),
                 y.cast("double").alias("label"), p.cast("double").alias("prediction"))
        for t, m, y, p in pairs
    ]))
    return scored.select(rows.alias("r")).select(*[f"r.{c}" for c in columns])


def train_models(spark, tables: RaceTables, names=MODELS, params: ForestParams = JOB_FOREST, min_tracks: int = MIN_TRACKS):
    """Train the named models; returns (results by name, metrics DataFrame)."""
    shared_dir(spark)
    results, rows = {}, []
    for name in names:
        try:
            results[name] = train_one(name, _persisted(training_set(tables, name)), params, min_tracks)
            rows += _metric_rows(results[name])
        except Exception as exc:  # one failing model must not stop the others
            traceback.print_exc()
            results[name] = TrainResult(name, "failed", None, [], [], 0, 0)
            rows += _metric_rows(results[name], f"{type(exc).__name__}: {exc}"[:500])
    return results, spark.createDataFrame(rows, METRICS_SCHEMA)


def refresh_models(
    spark: SparkSession,
    tables: RaceTables,
    store: str,
    names: list[str] = MODELS,
    params: ForestParams = JOB_FOREST,
    min_tracks: int = MIN_TRACKS,
    force: bool = False,
    samples: DataFrame | None = None,
) -> DataFrame:
    """Bring the published models of ``store`` up to date with ``tables``; one row per model.

    Nothing is computed for a model published from the same raw rows.
    Otherwise its training table is built, and the model is trained only if
    that table's complete rows changed, too.  Of the telemetry, only tracks
    whose samples changed since the last refresh are summed again.  ``action``
    is 'trained', 'reused', 'insufficient_data' or 'failed'; ``force`` trains
    in any case.  ``samples`` is the :func:`sample_states` of ``tables``, if
    already found.
    """
    samples = sample_states(tables) if samples is None else samples
    inputs = data_version({k: v for k, v in vars(tables).items() if v is not None}, {"telemetry": samples})
    settings, outcome = f"{params} {min_tracks}", []
    summed = functools.cache(lambda: with_vehicle_laps(spark, tables, store, samples))
    for name in names:
        try:
            entry = _refresh(spark, summed, store, name, inputs, settings, params, min_tracks, force)
            outcome.append((name, *entry))
        except Exception:  # one failing model must not stop the others
            traceback.print_exc()
            outcome.append((name, "failed", None, None))
    return spark.createDataFrame(outcome, "model string, action string, training_rows bigint, tracks bigint")


def sample_states(tables: RaceTables) -> DataFrame:
    """The state of each track's telemetry; found once per job, as it takes a pass over all samples."""
    return materialize(track_states(tables.telemetry))


def with_vehicle_laps(spark: SparkSession, tables: RaceTables, store: str, samples: DataFrame | None = None) -> RaceTables:
    """``tables`` with the vehicle laps that ``store`` keeps, brought up to date, in place of telemetry samples."""
    refresh_vehicle_laps(tables.telemetry, store, samples)
    return replace(tables, telemetry=read_vehicle_laps(spark, store))


def _refresh(spark, tables, store, name, inputs, settings, params, min_tracks, force) -> tuple[str, int, int]:
    entry = registry.current(spark, store, name)
    usable = entry is not None and entry.settings == settings and not force
    if usable and entry.inputs == inputs:
        return "reused" if entry.path else entry.status, entry.rows, entry.tracks
    key, features, labels, min_rows = TRAINING[name]
    data = _persisted(training_set(tables(), name))
    numbers, texts = (features, labels) if name == "strategy" else (features + labels, [])
    complete = complete_rows(data, features + ([] if name == "strategy" else labels)).where(F.col(labels[0]).isNotNull())
    state = _persisted(row_states(complete, key, numbers, texts))
    size = state.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.count("*")).first()
    known = {"model": name, "inputs": inputs, "settings": settings, "features": features, "rows": size[0], "tracks": size[1]}
    if size[0] < min_rows or size[1] < least_tracks(name, min_tracks):
        registry.add_entry(spark, store, status="insufficient_data", **known)
        return "insufficient_data", *size
    if usable and entry.path and same_rows(state, spark.read.parquet(f"{entry.path}/state")):
        registry.add_entry(spark, store, status="trained", path=entry.path, **known)
        return "reused", *size
    res = train_one(name, data, params, min_tracks)
    if res.model is None:
        registry.add_entry(spark, store, status=res.status, **known)
        return res.status, *size
    metrics = spark.createDataFrame(_metric_rows(res), METRICS_SCHEMA)
    path = registry.save_version(store, name, res.model, state=state, metrics=metrics.coalesce(1), holdout=holdout_predictions(name, res))
    registry.add_entry(spark, store, status="trained", path=path, **known)
    return "trained", *size


def published_store(spark: SparkSession, root: str) -> str:
    """Where the models of a dataset folder are published unless a job is given a store."""
    return f"{shared_dir(spark)}/pitwall/published/{hashlib.md5(root.encode()).hexdigest()}"


def published_models(
    spark: SparkSession, root: str, names: list[str], store: str | None = None, samples: DataFrame | None = None
) -> dict[str, PipelineModel | None]:
    """The models of ``store``, trained again first where their data changed; None where none can be trained."""
    store = store or published_store(spark, root)
    done = refresh_models(spark, race_tables(spark, root), store, names, samples=samples).collect()
    if failed := [r.model for r in done if r.action == "failed"]:
        raise RuntimeError(f"training failed for {failed}")
    return {n: load_model(spark, store, n) for n in names}


# ------------------------------------------------------------- scoring


def score_tire_rows(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    keys = ["track", "number", "start_row_ord"]
    if model is None:
        return features.select(
            *keys, *[F.lit(v).alias(f"pred_{k}") for k, v in DEFAULT_TIRE_RATES.items()], F.lit("heuristic").alias("source")
        )
    scored = model.transform(features)
    return scored.select(*keys, *[F.col(f"pred_{k}") for k in D.TIRE_LABELS], F.lit("model").alias("source"))


def score_fuel_rows(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    from pitwall.operators.fuel import heuristic_fuel

    keys = ["track", "vehicle_id", "lap"]
    if model is None:
        pred = heuristic_fuel(
            F.coalesce(F.col("avg_speed"), F.lit(120.0)),
            F.coalesce(F.col("lap_time"), F.lit(90.0)),
            F.coalesce(F.col("acceleration_intensity"), F.lit(0.4)),
        )
        return features.select(*keys, pred.alias("predicted_fuel"), F.lit("heuristic").alias("source"))
    scored = model.transform(features)
    return scored.select(*keys, clamp(F.col(f"pred_{D.FUEL_LABEL}"), 1.0, 6.0).alias("predicted_fuel"), F.lit("model").alias("source"))


def score_strategy_rows(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    keys = ["row_ord", "track", "number"]
    if model is None:
        return features.select(
            *keys,
            F.lit("middle").alias("predicted_strategy"),
            no_model_probabilities(DEFAULT_STRATEGY_PROBABILITIES).alias("probabilities"),
            F.lit("heuristic").alias("source"),
        )
    from pyspark.ml.functions import vector_to_array

    back = [s for s in model.stages if s.__class__.__name__ == "IndexToString"][0]
    labels = back.getLabels()
    scored = model.transform(features).withColumn("_p", vector_to_array("probability"))
    probs = F.map_from_arrays(F.array(*[F.lit(x) for x in labels]), F.slice(F.col("_p"), 1, len(labels)))
    return scored.select(
        *keys, F.col(f"pred_{D.STRATEGY_LABEL}").alias("predicted_strategy"), probs.alias("probabilities"), F.lit("model").alias("source")
    )


def score_weather_rows(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    from pitwall.operators.weather import heuristic_weather_impact

    if model is None:
        pred = heuristic_weather_impact(
            F.col("air_temp"), F.col("humidity"), F.col("wind_speed"), F.col("rain"), F.col("track_weather_sensitivity")
        )
        return features.select("row_ord", "track", pred.alias("predicted_impact"), F.lit("heuristic").alias("source"))
    scored = model.transform(features)
    return scored.select(
        "row_ord", "track", clamp(F.col(f"pred_{D.WEATHER_LABEL}"), -8.0, 8.0).alias("predicted_impact"), F.lit("model").alias("source")
    )


SCORERS = {"tire": score_tire_rows, "fuel": score_fuel_rows, "strategy": score_strategy_rows, "weather": score_weather_rows}


# ------------------------------------------------------------- jobs


def _train_job(spark, root, name):
    _, metrics = train_models(spark, race_tables(spark, root), [name])
    return metrics


def train_tire(spark, root):
    """Train the four tire-degradation forests; report train and test R-squared."""
    return _train_job(spark, root, "tire")


def train_fuel(spark, root):
    """Train the fuel-use forest; report train and test R-squared."""
    return _train_job(spark, root, "fuel")


def train_strategy(spark, root):
    """Train the pit-strategy classifier; report train and test accuracy."""
    return _train_job(spark, root, "strategy")


def train_weather(spark, root):
    """Train the weather-impact forest; report train and test R-squared."""
    return _train_job(spark, root, "weather")


def _published_metrics(spark, store: str) -> DataFrame:
    """Metrics of the newest entry of each model, with whether its model can be loaded again."""
    rows, stored = [], None
    for name in MODELS:
        entry = registry.current(spark, store, name)
        if entry is None or not entry.path:
            res = TrainResult(name, entry.status if entry else "failed", None, [], [], *((entry.rows, entry.tracks) if entry else (0, 0)))
            rows += [(*r, False) for r in _metric_rows(res)]
            continue
        part = spark.read.schema(METRICS_SCHEMA).parquet(f"{entry.path}/metrics")
        part = part.withColumn("reloaded", F.lit(load_model(spark, store, name) is not None))
        stored = part if stored is None else stored.unionByName(part)
    missing = spark.createDataFrame(rows, T.StructType([*METRICS_SCHEMA.fields, T.StructField("reloaded", T.BooleanType())]))
    return missing if stored is None else stored.unionByName(missing)


def train_and_publish(spark, root, store: str | None = None):
    """Train all four models, save models and metrics, reload them and report per-model status."""
    store = store or published_store(spark, root)
    refresh_models(spark, race_tables(spark, root), store, force=True)
    return _published_metrics(spark, store)


def _score_with(spark, root, name, store=None):
    store = store or published_store(spark, root)
    tables = race_tables(spark, root)
    samples = sample_states(tables)
    model = published_models(spark, root, [name], store, samples)[name]
    return SCORERS[name](training_set(with_vehicle_laps(spark, tables, store, samples), name), model)


def score_tire(spark, root):
    """Predicted tire degradation rates per stint (published model, else defaults)."""
    return _score_with(spark, root, "tire")


def score_strategy(spark, root):
    """Predicted pit strategy per result row (published classifier, else 'middle')."""
    return _score_with(spark, root, "strategy")


def score_weather_observations(spark, root, store: str | None = None):
    """Weather impact of every weather observation by the published model, beside the heuristic one."""
    model = published_models(spark, root, ["weather"], store)["weather"]
    rows = D.observation_features(read_table(spark, root, "weather"))
    if model is None:
        return rows.select("row_ord", "track", F.col("heuristic_impact").alias("impact"), F.lit("heuristic").alias("source"), "heuristic_impact")
    impact = clamp(F.col(f"pred_{D.WEATHER_LABEL}"), -8.0, 8.0)
    return model.transform(rows).select("row_ord", "track", impact.alias("impact"), F.lit("model").alias("source"), "heuristic_impact")


def strategy_confidence(spark, root):
    """Probability of each trained strategy class per result row, one row per class."""
    scored = _score_with(spark, root, "strategy")
    return scored.select("row_ord", "track", "number", "source", F.explode("probabilities").alias("strategy", "probability"))


def batch_scoring(spark, root, store: str | None = None):
    """Load the published models and score every current feature row.

    Returns one long table: model, key (as text), target, prediction, source.
    """
    store = store or published_store(spark, root)
    raw = race_tables(spark, root)
    samples = sample_states(raw)
    models = published_models(spark, root, MODELS, store, samples)
    tables = with_vehicle_laps(spark, raw, store, samples)
    sets = {n: training_set(tables, n) for n in MODELS}
    parts = []
    tire = score_tire_rows(sets["tire"], models["tire"])
    for lab in D.TIRE_LABELS:
        parts.append(tire.select(F.lit("tire").alias("model"), F.concat_ws("|", "track", "number", "start_row_ord").alias("key"),
                                 F.lit(lab).alias("target"), F.col(f"pred_{lab}").alias("prediction"), F.lit(None).cast("string").alias("label"), "source"))
    fuel = score_fuel_rows(sets["fuel"], models["fuel"])
    parts.append(fuel.select(F.lit("fuel").alias("model"), F.concat_ws("|", "track", "vehicle_id", "lap").alias("key"),
                             F.lit("litres_per_lap").alias("target"), F.col("predicted_fuel").alias("prediction"), F.lit(None).cast("string").alias("label"), "source"))
    strat = score_strategy_rows(sets["strategy"], models["strategy"])
    parts.append(strat.select(F.lit("strategy").alias("model"), F.col("row_ord").cast("string").alias("key"),
                              F.lit("strategy").alias("target"), F.lit(None).cast("double").alias("prediction"), F.col("predicted_strategy").alias("label"), "source"))
    wea = score_weather_rows(sets["weather"], models["weather"])
    parts.append(wea.select(F.lit("weather").alias("model"), F.col("row_ord").cast("string").alias("key"),
                            F.lit("weather_impact").alias("target"), F.col("predicted_impact").alias("prediction"), F.lit(None).cast("string").alias("label"), "source"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_importance(spark, root, store: str | None = None):
    """Features of each published model ranked by impurity importance (mean over the tire forests)."""
    models = published_models(spark, root, MODELS, store)
    rows = [r for name, model in models.items() for r in feature_importance_rows(name, model, TRAINING[name][1])]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def model_scorecard(spark, root, store: str | None = None):
    """Grade each published model from its kept holdout predictions, with the share of successful evaluations.

    A model that can't be trained is graded FAILED.
    """
    store = store or published_store(spark, root)
    refresh_models(spark, race_tables(spark, root), store)
    holdout = None
    for name in MODELS:
        entry = registry.current(spark, store, name)
        if entry is not None and entry.path:
            part = spark.read.schema(HOLDOUT_SCHEMA).parquet(f"{entry.path}/holdout")
        else:
            part = spark.createDataFrame([(name, None, "accuracy" if name == "strategy" else "r2", None, None)], HOLDOUT_SCHEMA)
        holdout = part if holdout is None else holdout.unionByName(part)
    return scorecard(holdout)


# model -> name in the report and the least measure it should reach
TARGETS = {"tire": ("tire_degradation", 0.7), "fuel": ("fuel_consumption", 0.8), "strategy": ("pit_strategy", 0.7), "weather": ("weather_impact", None)}


def _measure(spark, tables: RaceTables, store: str, name: str) -> float | None:
    """Share of plausible predictions of a published model; for the strategy model, its accuracy on held-out rows."""
    if name == "strategy":
        kept = spark.read.schema(HOLDOUT_SCHEMA).parquet(f"{registry.current(spark, store, name).path}/holdout")
        return kept.agg(share(F.col("label") == F.col("prediction"))).first()[0]
    rows = D.observation_features(tables.weather) if name == "weather" else training_set(tables, name)
    if name == "tire":
        in_range = [F.col(f"pred_degradation_s{i}").between(0.01, 0.5).cast("int") for i in (1, 2, 3)]
        good = in_range[0] + in_range[1] + in_range[2] >= 2
    elif name == "fuel":
        good = F.col(f"pred_{D.FUEL_LABEL}").between(1.5, 4.0)
    else:
        good = F.col(f"pred_{D.WEATHER_LABEL}").between(-5.0, 5.0)
    return load_model(spark, store, name).transform(rows).agg(share(good)).first()[0]


def evaluation_report(spark, root, store: str | None = None):
    """Which of the four published models miss their target, with an overall assessment; also stored as JSON."""
    published = store or published_store(spark, root)
    raw = race_tables(spark, root)
    samples = sample_states(raw)
    refresh_models(spark, raw, published, samples=samples)
    tables = with_vehicle_laps(spark, raw, published, samples)
    rows = []
    for name, (title, target) in TARGETS.items():
        measure = None
        try:
            if load_model(spark, published, name) is not None:
                measure = _measure(spark, tables, published, name)
        except Exception:  # reported as failed; the other models are still evaluated
            traceback.print_exc()
        done = measure is not None
        rows.append((title, "success" if done else "failed", measure, target, not done or (target is not None and measure < target)))
    succeeded = sum(r[1] == "success" for r in rows) / len(rows)
    assessment = "EXCELLENT" if succeeded >= 0.8 else "GOOD" if succeeded >= 0.6 else "NEEDS IMPROVEMENT"
    report = spark.createDataFrame(
        [(*r, assessment) for r in rows],
        "model string, status string, measure double, target double, needs_work boolean, assessment string",
    )
    report.coalesce(1).write.mode("overwrite").json(f"{store or run_dir(spark, 'evaluation')}/report")
    return report


def tire_unseen_cars(spark, root, store: str | None = None, params: ForestParams = JOB_FOREST):
    """Tire model errors on cars that were held out whole; R-squared of each rate is stored beside."""
    shared_dir(spark)
    data = _persisted(training_set(race_tables(spark, root), "tire"))
    cars = _persisted(holdout_groups(data, CAR, params.seed))
    res = train_one("tire", data, params)
    spark.createDataFrame(_metric_rows(res), METRICS_SCHEMA).coalesce(1).write.mode("overwrite").json(
        f"{store or run_dir(spark, 'tire_unseen_cars')}/metrics"
    )
    counts = cars.join(data.groupBy(*CAR).agg(F.count("*").alias("stints")), CAR)
    names = dict(zip(["degradation_s1", "degradation_s2", "degradation_s3", "grip_loss_rate"], ["error_s1", "error_s2", "error_s3", "error_grip"]))
    if res.model is None:
        return counts.select(*CAR, "split", "stints", *[F.lit(None).cast("double").alias(e) for e in names.values()])
    errors = res.model.transform(res.holdout).groupBy(*CAR).agg(
        *[F.avg(F.abs(F.col(f"pred_{label}") - F.col(label))).alias(e) for label, e in names.items()]
    )
    return counts.join(errors, CAR, "left").select(*CAR, "split", "stints", *names.values())


def train_all_models(spark, root, store: str | None = None):
    """End to end: discover tracks, load and enrich pending ones, train and publish all models.

    The store keeps the curated tables, the manifest, the enriched lap table,
    the fitted models and their metrics.  The models are trained from the
    curated tables, so they cover every track that the store has loaded.
    """
    from pitwall.sources import curated

    store = store or run_dir(spark, "train_all")
    if not exists(spark, f"{store}/manifest"):
        curated.seed_manifest(spark.createDataFrame([], curated.MANIFEST_SCHEMA), store)
    tracks_loaded = jobs.incremental_refresh(spark, root, store=store).select("track").distinct().count()
    stored = {n: spark.read.parquet(f"{store}/curated/{n}") for n in ("laps", "results", "telemetry", "weather")}
    # stored as 0 where a file has no such column; only the other car number counts then
    stored["laps"] = stored["laps"].withColumn("number", F.nullif("number", F.lit(0)))
    refresh_models(spark, RaceTables(**stored, calendar=read_table(spark, root, "race_calendar")), store)
    return _published_metrics(spark, store).withColumn("tracks_loaded", F.lit(tracks_loaded).cast("bigint"))
