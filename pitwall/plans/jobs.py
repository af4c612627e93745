"""Batch jobs over a dataset folder of raw race tables.

Each job takes ``(spark, root)`` where ``root`` is a folder holding the raw
tables as Parquet (``laps``, ``results``, ``telemetry``, ``weather``,
``race_calendar``, ``landing_files``, ``track_manifest``), wires the
operators together and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import charts, cleaning, features, fuel, matching, pace, race, stints, telemetry, weather
from pitwall.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ------------------------------------------------------------- cleaning


def clean_laps(spark, root):
    """Cleaned timing rows with pace drop and car consistency."""
    return cleaning.clean_laps(_t(spark, root, "laps"))


def pace_drop(spark, root):
    """Per lap: seconds lost to the car's fastest lap, and the car's lap-time consistency."""
    return cleaning.clean_laps(_t(spark, root, "laps")).select(
        "row_ord", "track", "number", "lap_number", "lap_time_seconds", "performance_drop", "consistency"
    )


def conform_schema(spark, root):
    """Weather observations conformed to the declared schema: types coerced, defaults filled."""
    from pitwall.sources.conform import conform

    return conform(_t(spark, root, "weather"), "weather")


def conform_race_tables(spark, root, store=None):
    """Store laps, results and telemetry in their declared types; count the cells that did not fit, per column."""
    from pitwall.session import run_dir
    from pitwall.sources import conform, curated

    store = store or run_dir(spark, "conformed")
    tables = {n: _t(spark, root, n) for n in ("laps", "results", "telemetry")}
    reports = [conform.unfit_cells(df, n) for n, df in tables.items()]
    for name, df in tables.items():
        curated.write_partitions(conform.conform_cells(df, name), f"{store}/{name}")
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def parse_duration_columns(spark, root):
    """Timing-table duration texts in seconds."""
    return cleaning.parse_duration_columns(_t(spark, root, "laps"))


def resolve_lap_keys(spark, root):
    """Car and lap keys for every timing row."""
    return cleaning.resolve_lap_keys(_t(spark, root, "laps"))


def clean_results(spark, root):
    """Cleaned classification rows."""
    return cleaning.clean_results(_t(spark, root, "results"))


def parse_gap_columns(spark, root):
    """Result gaps in unsigned seconds."""
    return cleaning.parse_gap_columns(_t(spark, root, "results"))


def normalize_table(spark, root):
    """Classification text values trimmed, with null tokens made missing."""
    return cleaning.normalize_table(_t(spark, root, "results"), cleaning.NORMALIZED_RESULT_COLUMNS)


def clean_telemetry(spark, root):
    """Telemetry samples with parsed timestamps, filled sensors and total acceleration."""
    return cleaning.clean_telemetry(_t(spark, root, "telemetry"))


def clean_weather(spark, root):
    """Weather observations with one timestamp source per track."""
    return cleaning.clean_weather(_t(spark, root, "weather"))


def vehicle_crosswalk(spark, root):
    """Telemetry vehicle ids mapped to car numbers and canonical ids."""
    return cleaning.vehicle_crosswalk(_t(spark, root, "telemetry"))


def lap_timestamps(spark, root):
    """UTC crossing time of every timing row."""
    _, stamped = features.stamped_weather(_t(spark, root, "laps"), _t(spark, root, "weather"), _t(spark, root, "race_calendar"))
    return stamped


# ------------------------------------------------------------- pace and aggregates


def tire_degradation(spark, root):
    """Per-car lap-time degradation slope, gated on fit quality."""
    return pace.tire_degradation(_t(spark, root, "laps"))


def sector_degradation(spark, root):
    """Per-car sector-time slopes."""
    return pace.sector_degradation(_t(spark, root, "laps"))


def car_performance(spark, root):
    """Per-car performance metrics."""
    return pace.car_performance(_t(spark, root, "laps"))


def tire_age_consistency(spark, root):
    """Per-lap car spread of lap times and tire-age term."""
    return pace.tire_age_consistency(_t(spark, root, "laps"))


def baseline_pace(spark, root):
    """Per-car baseline lap time."""
    return pace.baseline_pace(_t(spark, root, "laps"))


def track_consistency(spark, root):
    """Per-track lap-time spread and degradation summary."""
    return pace.track_consistency(_t(spark, root, "laps"))


def cross_track_consistency(spark, root):
    """Spread of lap-time means across tracks."""
    return pace.cross_track_consistency(pace.track_consistency(_t(spark, root, "laps")))


def overtaking_potential(spark, root):
    """Per-track overtaking potential."""
    return pace.overtaking_potential(_t(spark, root, "laps"))


def strategy_summary(spark, root):
    """Per-car strategy summary."""
    return pace.strategy_summary(_t(spark, root, "results"), _t(spark, root, "laps"))


# ------------------------------------------------------------- weather


def session_weather_impact(spark, root):
    """Per-track weather impact scores."""
    return weather.session_weather_impact(_t(spark, root, "weather"), _t(spark, root, "laps"))


def track_conditions(spark, root):
    """Per-track mean weather conditions with defaults."""
    return weather.track_conditions(_t(spark, root, "weather"), _t(spark, root, "laps"))


def weather_enriched(spark, root):
    """Derived weather physics per observation."""
    return weather.weather_enriched(_t(spark, root, "weather"))


def score_weather(spark, root):
    """Heuristic weather impact per observation."""
    return weather.score_weather(_t(spark, root, "weather"))


def nearest_weather(spark, root):
    """Timing rows matched to the nearest weather observation."""
    return features.weather_matches(_t(spark, root, "laps"), _t(spark, root, "weather"), _t(spark, root, "race_calendar"))


def lap_weather_impact(spark, root):
    """Heuristic weather impact and tire temperature per weather-matched lap."""
    return features.lap_weather_impact(
        _t(spark, root, "laps"), _t(spark, root, "weather"), _t(spark, root, "race_calendar")
    )


def tire_temperature(spark, root):
    """Estimated tire temperature per weather-matched lap."""
    return lap_weather_impact(spark, root).select("row_ord", "tire_temp")


def weather_label(spark, root):
    """Weather impact label per weather-matched lap."""
    return features.weather_label(_t(spark, root, "laps"), _t(spark, root, "weather"), _t(spark, root, "race_calendar"))


# ------------------------------------------------------------- telemetry


def lap_telemetry_rollup(spark, root):
    """Per vehicle-lap telemetry summary."""
    return telemetry.lap_telemetry_rollup(_t(spark, root, "telemetry"))


def gear_changes(spark, root):
    """Per vehicle-lap total gear movement."""
    return telemetry.gear_changes(_t(spark, root, "telemetry"))


def lap_gforce(spark, root):
    """Per-lap acceleration statistics from the car's telemetry."""
    return telemetry.lap_gforce(_t(spark, root, "laps"), _t(spark, root, "telemetry"))


def lap_speed_gear(spark, root):
    """Per-lap speed and gear statistics from the car's telemetry."""
    return telemetry.lap_speed_gear(_t(spark, root, "laps"), _t(spark, root, "telemetry"))


def lap_telemetry_match(spark, root):
    """Per-lap driving figures by tiered vehicle matching."""
    return telemetry.lap_telemetry_match(_t(spark, root, "laps"), _t(spark, root, "telemetry"))


def nearest_lap(spark, root):
    """Telemetry vehicle laps matched to the nearest timing row."""
    return matching.nearest_lap(_t(spark, root, "laps"), _t(spark, root, "telemetry"))


# ------------------------------------------------------------- stints


def stint_features(spark, root):
    """Sliding five-lap stint features."""
    return stints.stint_features(_t(spark, root, "laps"))


def stint_targets(spark, root):
    """Per-stint degradation targets."""
    return stints.stint_targets(_t(spark, root, "laps"))


def stint_driving_style(spark, root):
    """Per-stint driving style from telemetry."""
    return stints.stint_driving_style(_t(spark, root, "laps"), _t(spark, root, "telemetry"))


def optimal_stint_length(spark, root):
    """Per-stint optimal stint length from the degradation targets."""
    from pitwall.operators.scoring import optimal_stint_length as osl

    return osl(stints.stint_targets(_t(spark, root, "laps")))


# ------------------------------------------------------------- race


def competitive_position(spark, root):
    """Per result row position, gaps and bands."""
    return race.competitive_position(_t(spark, root, "results"))


def pit_patterns(spark, root):
    """Per result row race length, stint ratio and caution share."""
    return race.pit_patterns(_t(spark, root, "results"), _t(spark, root, "laps"))


def strategy_label(spark, root):
    """Rule-based pit strategy per result row."""
    return race.strategy_label(_t(spark, root, "results"), _t(spark, root, "laps"))


def track_profile(spark, root):
    """Track constants for every track in the race tables."""
    return race.track_profile(*[_t(spark, root, n) for n in ("laps", "results", "telemetry", "weather")])


def eligible_tracks(spark, root):
    """Which models each track has enough data for."""
    return race.eligible_tracks(*[_t(spark, root, n) for n in ("laps", "results", "telemetry", "weather")])


# ------------------------------------------------------------- fuel


def lap_fuel_proxies(spark, root):
    """Per-lap fuel proxies."""
    return fuel.lap_fuel_proxies(_t(spark, root, "laps"))


def fuel_label(spark, root):
    """Litres per matched telemetry lap."""
    return fuel.fuel_label(_t(spark, root, "laps"), _t(spark, root, "telemetry"))


def score_fuel(spark, root):
    """Heuristic fuel use per matched telemetry lap."""
    return fuel.score_fuel(_t(spark, root, "laps"), _t(spark, root, "telemetry"))


def fuel_range(spark, root):
    """Laps of fuel left per matched lap."""
    return fuel.fuel_range(score_fuel(spark, root), _t(spark, root, "race_calendar"))


def fuel_rating(spark, root):
    """Fuel efficiency rating per matched lap."""
    return fuel.fuel_rating(score_fuel(spark, root))


def race_fuel_plan(spark, root):
    """Per car and race mean fuel use and tank range."""
    return fuel.race_fuel_plan(score_fuel(spark, root), _t(spark, root, "race_calendar"))


# ------------------------------------------------------------- race reports


def driver_consistency_ranking(spark, root):
    """Per track, cars ranked by steady lap times and low tire degradation."""
    return charts.driver_consistency_ranking(_t(spark, root, "laps"))


def race_lap_chart(spark, root):
    """Every car's position, gaps and places gained, lap by lap."""
    return charts.race_lap_chart(_t(spark, root, "laps"))


def live_timing_board(spark, root, store=None):
    """Live standings: every car's place, last lap and best lap after the lap lines received so far."""
    from pitwall.session import run_dir
    from pitwall.streaming import timing

    store = store or run_dir(spark, "timing")
    # as a pattern, since a stream's plain path must be a folder and the table may be one file
    timing.follow_laps(spark, f"{root.rstrip('/')}/{{laps}}.parquet", store)
    return timing.timing_board(spark, store)


def stint_pit_windows(spark, root):
    """Per car, the laps between pit stops and how much pace drops inside each stint."""
    return charts.stint_pit_windows(_t(spark, root, "laps"))


def race_stop_plan(spark, root):
    """Per car, the number of pit stops that loses least time within its fuel range."""
    laps = _t(spark, root, "laps")
    return charts.race_stop_plan(laps, stints.stint_targets(laps), race_fuel_plan(spark, root))


# ------------------------------------------------------------- enriched table


def race_tables(spark, root) -> features.RaceTables:
    return features.RaceTables(
        laps=_t(spark, root, "laps"),
        results=_t(spark, root, "results"),
        telemetry=_t(spark, root, "telemetry"),
        weather=_t(spark, root, "weather"),
        calendar=_t(spark, root, "race_calendar"),
    )


def lap_feature_table(spark, root):
    """One wide enriched row per timing row, with the strategy summary of its car."""
    wide, summary = features.lap_feature_table(race_tables(spark, root))
    return wide.join(summary, cleaning.CAR, "left")


# ------------------------------------------------------------- landing and curated storage


def _raw_tables(spark, root):
    return {n: _t(spark, root, n) for n in ("laps", "results", "telemetry", "weather")}


def track_catalog(spark, root):
    """Distinct tracks named by the landing folder's race table files."""
    from pitwall.sources.catalog import track_catalog as catalog

    return catalog(_t(spark, root, "landing_files"))


def training_progress(spark, root):
    """How many catalog tracks are processed and how many remain."""
    from pitwall.sources.curated import training_progress as progress

    return progress(_t(spark, root, "landing_files"), _t(spark, root, "track_manifest"))


def ingest_tracks(spark, root, store=None):
    """Load, conform and store every catalog track's four tables; report rows per track and table."""
    from pitwall.session import run_dir
    from pitwall.sources import curated
    from pitwall.sources.catalog import track_catalog as catalog

    store = store or run_dir(spark, "ingest")
    tracks = catalog(_t(spark, root, "landing_files")).select("track")
    return curated.ingest(spark, tracks, _raw_tables(spark, root), store)


def incremental_refresh(spark, root, store=None):
    """Process only catalog tracks not yet recorded in the manifest, then record them."""
    from pitwall.session import run_dir
    from pitwall.sources import curated

    if store is None:
        store = run_dir(spark, "refresh")
        curated.seed_manifest(_t(spark, root, "track_manifest"), store)

    def enrich(subset):
        wide, summary = features.lap_feature_table(
            features.RaceTables(subset["laps"], subset["results"], subset["telemetry"], subset["weather"])
        )
        return {"laps": wide, "strategy": summary}

    return curated.incremental_refresh(spark, _t(spark, root, "landing_files"), _raw_tables(spark, root), store, enrich)


def curated_roundtrip(spark, root, store=None):
    """Store the timing table partitioned by track, rewrite one track, read back and summarize."""
    from pitwall.session import run_dir
    from pitwall.sources import curated

    store = store or run_dir(spark, "roundtrip")
    laps = _t(spark, root, "laps")
    # run_dir also points the session's checkpoint directory at the shared folder
    path = f"{store}/laps"
    curated.write_partitions(laps, path)
    first = laps.agg(F.min("track")).first()[0]
    if first is not None:
        one = curated.read_partitions(spark, path, laps.schema).where(F.col("track") == first).checkpoint(eager=True)
        curated.write_partitions(one, path)
    back = curated.read_partitions(spark, path, laps.schema)
    return back.groupBy("track").agg(
        F.count("*").alias("rows"),
        F.count_distinct("row_ord").alias("distinct_row_ord"),
        F.min("row_ord").alias("min_row_ord"),
        F.max("row_ord").alias("max_row_ord"),
    )


# ------------------------------------------------------------- data quality


def _cleaned(spark, root):
    return {
        "laps": cleaning.clean_laps(_t(spark, root, "laps")),
        "results": cleaning.clean_results(_t(spark, root, "results")),
        "telemetry": cleaning.clean_telemetry(_t(spark, root, "telemetry")),
        "weather": cleaning.clean_weather(_t(spark, root, "weather")),
    }


def load_profile(spark, root):
    """Per catalog track and raw table: load status, size, null share and compliance."""
    from pitwall.operators.quality import load_profile as profile

    return profile(_t(spark, root, "landing_files"), _raw_tables(spark, root))


def clean_profile(spark, root):
    """Per track and cleaned table: status, null and zero shares and a grade."""
    from pitwall.operators.quality import clean_profile as profile

    tracks = _t(spark, root, "laps").select("track").distinct()
    return profile(tracks, _cleaned(spark, root))


def quality_report(spark, root):
    """Overall data quality verdict over all tracks' cleaned tables."""
    from pitwall.operators.quality import quality_report as report

    return report(clean_profile(spark, root))


def cleaning_audit(spark, root):
    """Rows before and after cleaning per track and table."""
    from pitwall.operators.quality import cleaning_audit as audit

    return audit(_raw_tables(spark, root), _cleaned(spark, root))


def feature_coverage(spark, root):
    """Per track: how far enrichment reached."""
    from pitwall.operators.quality import feature_coverage as coverage

    wide, summary = features.lap_feature_table(race_tables(spark, root))
    return coverage(_t(spark, root, "laps"), wide, summary)


# ------------------------------------------------------------- evaluation


def evaluation_sample(spark, root, n: int = 5, seed: int = 42):
    """Seeded choice of result rows to score per track."""
    from pitwall.operators.evaluation import evaluation_sample as sample

    return sample(_t(spark, root, "results"), n=n, seed=seed)


def evaluate_tire(spark, root):
    """Plausibility of stint degradation rates and stint lengths."""
    from pitwall.operators.evaluation import evaluate_tire as ev
    from pitwall.operators.scoring import optimal_stint_length as osl

    targets = stints.stint_targets(_t(spark, root, "laps"))
    return ev(targets, osl(targets))


def evaluate_fuel(spark, root):
    """Distribution and plausibility of fuel predictions."""
    from pitwall.operators.evaluation import evaluate_fuel as ev

    return ev(score_fuel(spark, root))


def evaluate_weather(spark, root):
    """Distribution of weather impact scores over every observation."""
    from pitwall.operators.evaluation import evaluate_weather as ev

    return ev(weather.score_weather(_t(spark, root, "weather")))


def evaluate_strategy(spark, root):
    """Count per strategy class and overall validity, with the no-model probabilities."""
    from pitwall.operators.evaluation import evaluate_strategy as ev
    from pitwall.operators.evaluation import no_model_probabilities
    from pitwall.operators.scoring import DEFAULT_STRATEGY_PROBABILITIES

    labels = race.strategy_label(_t(spark, root, "results"), _t(spark, root, "laps"))
    scored = labels.withColumn("probabilities", no_model_probabilities(DEFAULT_STRATEGY_PROBABILITIES))
    return ev(scored)


# ------------------------------------------------------------- training sets and ML helpers


def tire_training_set(spark, root):
    """One row per stint with 25 tire features and four degradation labels."""
    from pitwall.operators.datasets import tire_training_set as build

    return build(_t(spark, root, "laps"), _t(spark, root, "telemetry"), _t(spark, root, "weather"))


def fuel_training_set(spark, root):
    """One row per matched telemetry lap with 18 fuel features and the fuel label."""
    from pitwall.operators.datasets import fuel_training_set as build

    return build(_t(spark, root, "laps"), _t(spark, root, "telemetry"))


def strategy_training_set(spark, root):
    """One row per result row of a car with laps with 28 strategy features and the label."""
    from pitwall.operators.datasets import strategy_training_set as build

    return build(_t(spark, root, "results"), _t(spark, root, "laps"), _t(spark, root, "weather"))


def weather_training_set(spark, root):
    """One row per weather-matched lap with 20 weather features and the impact label."""
    from pitwall.operators.datasets import weather_training_set as build

    return build(_t(spark, root, "laps"), _t(spark, root, "weather"), _t(spark, root, "telemetry"), _t(spark, root, "race_calendar"))


def union_aligned(spark, root):
    """Per-track stint feature frames stacked and aligned to the tire model's feature list.

    Stints with telemetry have driving-style features besides the timing ones,
    stints without lack them.  Both frames are aligned to the full tire feature
    list (absent columns 0.0, extras dropped) before stacking.
    """
    from pitwall.operators.datasets import TIRE_FEATURES
    from pitwall.operators.datasets import union_aligned as align

    laps = _t(spark, root, "laps")
    feats = stints.stint_features(laps).withColumn("car_number", F.col("number").cast("double"))
    style = stints.stint_driving_style(laps, _t(spark, root, "telemetry"))
    keys = ["track", "number", "start_row_ord"]
    extra = style.select(*keys, *[c for c in style.columns if c not in feats.columns])
    return align([feats.join(extra, keys), feats.join(extra, keys, "left_anti")], TIRE_FEATURES, keys)


def standardize_features(spark, root):
    """The fuel training rows, complete and scaled to zero mean and unit population spread."""
    from pitwall.operators.datasets import FUEL_FEATURES, FUEL_LABEL
    from pitwall.operators.modeling import standardize_features as scale

    from pitwall.session import shared_dir

    shared_dir(spark)
    # Materialize the training rows once (as training does) so the completeness
    # filter is not pushed into, and duplicated across, the feature expressions.
    rows = fuel_training_set(spark, root).checkpoint(eager=True)
    return scale(rows, FUEL_FEATURES, [FUEL_LABEL])


def holdout_split(spark, root, seed: int = 42, test_share: float = 0.2):
    """Seeded 80/20 split of the strategy-labelled result rows, stratified by label."""
    from pitwall.operators.modeling import holdout_split as split

    labels = race.strategy_label(_t(spark, root, "results"), _t(spark, root, "laps"))
    return split(labels, ["row_ord"], seed=seed, test_share=test_share, stratify="strategy").select("row_ord", "strategy", "split")


def encode_labels(spark, root):
    """Alphabetical index and row count of each strategy label."""
    from pitwall.operators.modeling import encode_labels as encode

    return encode(race.strategy_label(_t(spark, root, "results"), _t(spark, root, "laps")))


def pace_loss_by_car(spark, root):
    """Which cars lose pace fastest on each track: degradation slope with the track's wear factor."""
    from pitwall.functions.tracks import track_constant

    deg = pace.tire_degradation(_t(spark, root, "laps"))
    return deg.withColumn("track_wear_factor", track_constant("track_wear_factor")).orderBy(
        "track", F.desc_nulls_last("tire_degradation_rate"), "number"
    )
