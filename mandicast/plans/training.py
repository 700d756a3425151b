"""The training job and the jobs that reuse its output.

``train_and_compare`` cleans the reports, aggregates the watch-list series,
derives features, splits each series by time, fits a pooled random forest
and pooled gradient-boosted trees on the train rows, scores all three
forecasts (naive, forest, boosted) on the test rows and writes:

* the split feature table (Parquet; it also cuts the lineage before fitting),
* the predictions (headed CSV, replaced on every run),
* the comparison (headed CSV, one row per model),
* both fitted models and the series-code table,
* split counts and gains of the boosted model's inputs.

Every run has a folder of its own under ``spark.checkpoint.dir`` and is listed
as finished once complete, so jobs that fit at the same time never touch each
other's files. Runs are grouped by input files and settings. Reporting and
scoring jobs, also those of other applications, use the newest finished run of
their group; once a report file is added or changed they fit anew.
``train_and_compare`` always fits.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from mandicast.config import (
    BOOSTED_LABEL,
    DEFAULT_LIST,
    FEATURE_COLUMNS,
    FOREST_LABEL,
    MIN_DATES,
    NAIVE_LABEL,
    NATIONAL,
    PER_STATE,
    SPLIT_CUTOFF,
    TEST_FRACTION,
    TOP_FEATURES,
    TOP_SERIES,
    BoostParams,
    ModelParams,
    SeriesSpec,
)
from mandicast.operators import metrics, models
from mandicast.operators.boosting import LeafwiseParams, fit_leafwise
from mandicast.operators.clean import cutoff_filter_price_outliers
from mandicast.operators.features import (
    build_features,
    feature_matrix,
    leak_free_features,
    series_codes,
    series_window,
    usable_column,
)
from mandicast.operators.joins import join_small, sized_broadcast
from mandicast.operators.series import daily_series
from mandicast.operators.split import chronological_split, common_cutoff_split
from mandicast.plans import inputs
from mandicast.plans.backtest import eligible_split, rank_series, state_split
from mandicast.plans.reporting import log, log_table
from mandicast.session import checkpoint_dir
from mandicast.sources.tables import (
    read_comparison_csv,
    read_predictions_csv,
    write_comparison_csv,
    write_predictions_csv,
)

FORECAST_LABELS = {NAIVE_LABEL: "naive_pred", FOREST_LABEL: "rf_pred", BOOSTED_LABEL: "gbt_pred"}


@dataclass(frozen=True)
class RunPaths:
    """Where one training run keeps its tables and models."""

    root: str

    @property
    def split(self) -> str:
        return f"{self.root}/split"

    @property
    def predictions(self) -> str:
        return f"{self.root}/predictions"

    @property
    def comparison(self) -> str:
        return f"{self.root}/comparison"

    @property
    def forest(self) -> str:
        return f"{self.root}/models/forest"

    @property
    def boosted(self) -> str:
        return f"{self.root}/models/boosted"

    @property
    def codes(self) -> str:
        return f"{self.root}/models/codes"

    @property
    def importance(self) -> str:
        return f"{self.root}/importance"

    @property
    def info(self) -> str:
        return f"{self.root}/run_info"


@dataclass(frozen=True)
class TrainingSetup:
    """A split feature table and how to key it."""

    split: DataFrame
    spec: SeriesSpec = NATIONAL
    codes: DataFrame | None = None
    params: ModelParams = field(default_factory=ModelParams)


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever a file of the reports or the watch lists does."""
    digest = hashlib.sha1()
    for table in ("price_reports", "watchlists"):
        files = spark.read.parquet(f"{data_dir}/{table}.parquet").select("_metadata.*")
        files = files.groupBy("file_name", "file_size", "file_modification_time").count()
        digest.update(repr(sorted(map(tuple, files.collect()))).encode())
    return digest.hexdigest()


def run_group(spark: SparkSession, data_dir: str, tag: str, params: ModelParams) -> str:
    """The folder of all runs over the same input files with the same settings."""
    files = input_fingerprint(spark, data_dir)
    digest = hashlib.sha1(f"{files}|{data_dir}|{tag}|{params!r}".encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark).rstrip('/')}/mandicast-runs/{tag}-{digest}"


def finished_run(spark: SparkSession, group: str, only: str | None) -> RunPaths | None:
    """The newest finished run of a group, complete or with the model ``only``."""
    try:
        runs = spark.read.parquet(f"{group}/finished/*")
    except AnalysisException:
        return None
    newest = runs.where(F.col("models").isin("all", only or "all")).orderBy(F.desc("finished_at")).first()
    return RunPaths(newest["root"]) if newest else None


def write_split(spark: SparkSession, setup: TrainingSetup, paths: RunPaths) -> None:
    split = setup.split.withColumn("usable", usable_column(FEATURE_COLUMNS, setup.spec.value))
    split.write.mode("overwrite").parquet(paths.split)
    codes = setup.codes
    if codes is None:
        codes = spark.read.parquet(paths.split).select(*setup.spec.keys, setup.spec.code).distinct()
    codes.write.mode("overwrite").parquet(paths.codes)
    usable = spark.read.parquet(paths.split).groupBy("split").agg(
        F.count_if("usable").alias("n_used"), F.count_if(~F.col("usable")).alias("n_dropped")
    )
    log_table("Rows used, and dropped for a null label or input", usable)


def fit_models(spark: SparkSession, setup: TrainingSetup, paths: RunPaths, which: Sequence[str]) -> None:
    """Fit and save the ensembles named in ``which``, at the same time."""
    split = spark.read.parquet(paths.split)
    train = split.where((F.col("split") == "train") & F.col("usable"))
    if train.isEmpty():
        raise ValueError("no usable train rows to fit on")
    pipelines = {
        "forest": models.forest_pipeline(setup.params.forest, setup.spec.value),
        "boosted": models.boosted_pipeline(setup.params.boost, setup.spec.value),
    }

    def fit(name: str) -> None:
        pipelines[name].fit(train).write().overwrite().save(f"{paths.root}/models/{name}")

    with ThreadPoolExecutor(len(which)) as pool:
        list(pool.map(fit, which))


def fit_and_write(spark: SparkSession, setup: TrainingSetup, paths: RunPaths) -> None:
    """Fit both ensembles on the usable train rows and write every output."""
    write_split(spark, setup, paths)
    fit_models(spark, setup, paths, ("forest", "boosted"))
    write_results(spark, setup, paths)


def write_results(spark: SparkSession, setup: TrainingSetup, paths: RunPaths) -> None:
    """Score the test rows with both saved ensembles; write what came out."""
    spec = setup.spec
    split = spark.read.parquet(paths.split)
    counts = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~F.col("usable")).alias("n_dropped")
    ).collect()
    forest, boosted = PipelineModel.load(paths.forest), PipelineModel.load(paths.boosted)
    tests = split.where(F.col("split") == "test")
    scored = models.score(boosted, models.score(forest, tests, "rf_pred"), "gbt_pred")
    predictions = scored.withColumn("naive_pred", F.col("lag_1"))
    if spec == NATIONAL:
        write_predictions_csv(predictions, paths.predictions)
    else:
        predictions.drop("position", "n_series", "split", "usable").write.mode(
            "overwrite"
        ).options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(paths.predictions)
    comparison = metrics.model_comparison(
        _read_predictions(spark, paths, spec), FORECAST_LABELS, spec.value
    ).select("label", "mae", "rmse", "mape")
    write_comparison_csv(comparison, paths.comparison)

    models.split_importance(spark, paths.boosted).write.mode("overwrite").parquet(paths.importance)
    info = spark.createDataFrame(
        [(r["split"], int(r["n_rows"]), int(r["n_dropped"])) for r in counts],
        "split STRING, n_rows BIGINT, n_dropped BIGINT",
    )
    info.write.mode("overwrite").parquet(paths.info)


def _read_predictions(spark: SparkSession, paths: RunPaths, spec: SeriesSpec) -> DataFrame:
    if spec == NATIONAL:
        return read_predictions_csv(spark, paths.predictions)
    raw = spark.read.option("header", True).csv(paths.predictions)
    typed = [F.col(c) for c in spec.keys] + [F.col(spec.date).cast("date").alias(spec.date)]
    typed += [F.col(c).cast("double").alias(c) for c in ("modal_price", "lag_1", *FORECAST_LABELS.values())]
    return raw.select(*typed)


def ensure_run(
    spark: SparkSession,
    data_dir: str,
    tag: str,
    build: Callable[[], TrainingSetup],
    params: ModelParams | None = None,
    fresh: bool = False,
    only: str | None = None,
) -> RunPaths:
    """The newest run for (input files, tag, params), made first where there is none.

    ``fresh`` makes a new one in any case. ``only`` names the one model the
    caller needs; the run then has its split table and that model at least.
    """
    params = params or ModelParams()
    group = run_group(spark, data_dir, tag, params)
    found = None if fresh else finished_run(spark, group, only)
    if found:
        return found
    paths = RunPaths(f"{group}/{uuid.uuid4().hex}")
    setup = build()
    setup = TrainingSetup(setup.split, setup.spec, setup.codes, params)
    if only:
        write_split(spark, setup, paths)
        fit_models(spark, setup, paths, [only])
    else:
        fit_and_write(spark, setup, paths)
    done = spark.range(1).select(
        F.lit(paths.root).alias("root"), F.lit(only or "all").alias("models"), F.current_timestamp().alias("finished_at")
    )
    done.write.parquet(f"{group}/finished/{uuid.uuid4().hex}")
    return paths


def _listed_setup(spark: SparkSession, data_dir: str, list_name: str) -> Callable[[], TrainingSetup]:
    def build() -> TrainingSetup:
        checkpoint_dir(spark)
        daily = inputs.listed_daily(spark, data_dir, list_name).checkpoint()
        codes = series_codes(daily)
        return TrainingSetup(chronological_split(build_features(daily, codes=codes)), codes=codes)

    return build


def standard_run(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST,
                 params: ModelParams | None = None, **how) -> RunPaths:
    build = _listed_setup(spark, data_dir, list_name)
    return ensure_run(spark, data_dir, f"listed-{list_name}", build, params, **how)


def train_and_compare(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST,
                      params: ModelParams | None = None) -> DataFrame:
    """The main job; returns the comparison ``label, mae, rmse, mape``."""
    paths = standard_run(spark, data_dir, list_name, params, fresh=True)
    return read_comparison_csv(spark, paths.comparison)


def dropped_rows(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Rows left out of fitting or scoring for a null label or input, per split."""
    return spark.read.parquet(standard_run(spark, data_dir, list_name).info)


def prediction_table(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """The written predictions, read back with their declared types."""
    return read_predictions_csv(spark, standard_run(spark, data_dir, list_name).predictions)


def _one_forecast(spark: SparkSession, data_dir: str, list_name: str, model: str, prediction: str,
                  params: ModelParams | None) -> DataFrame:
    paths = standard_run(spark, data_dir, list_name, params, only=model)
    tests = spark.read.parquet(paths.split).where((F.col("split") == "test") & F.col("usable"))
    scored = models.score(PipelineModel.load(f"{paths.root}/models/{model}"), tests, prediction)
    return scored.select("commodity", "arrival_date", "modal_price", prediction)


def random_forest_forecast(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST,
                           params: ModelParams | None = None) -> DataFrame:
    """The forest's forecast of every usable test row; fits no other model."""
    return _one_forecast(spark, data_dir, list_name, "forest", "rf_pred", params)


def boosted_trees_forecast(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST,
                           params: ModelParams | None = None) -> DataFrame:
    """The boosted trees' forecast of every usable test row; fits no other model."""
    return _one_forecast(spark, data_dir, list_name, "boosted", "gbt_pred", params)


def leafwise_boosted_forecast(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST,
                              params: LeafwiseParams | None = None) -> DataFrame:
    """The forecast of every usable test row by trees that always split their best leaf.

    Saves the model; logs how many splits use each input, and the errors next to those
    of the naive forecast.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/mandicast-runs/leafwise-{uuid.uuid4().hex}"
    inputs.listed_split(spark, data_dir, list_name).where(usable_column()).write.parquet(f"{path}/split")
    split = spark.read.parquet(f"{path}/split")
    model = fit_leafwise(split.where("split = 'train'"), FEATURE_COLUMNS, "modal_price",
                         ["commodity", "arrival_date"], params)
    model.save(spark, f"{path}/model")
    log.info("splits by input: %s", model.split_counts())
    tests = split.where("split = 'test'").withColumn("leafwise_pred", model.forecast())
    tests.select("commodity", "arrival_date", "modal_price", "lag_1", "leafwise_pred").write.parquet(f"{path}/forecasts")
    found = spark.read.parquet(f"{path}/forecasts")
    log_table("Errors by model", metrics.model_comparison(found, {NAIVE_LABEL: "lag_1", "Leaf-wise trees": "leafwise_pred"}))
    return found.drop("lag_1")


def feature_importance(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Split count and normalised gain of each input of the boosted model."""
    paths = standard_run(spark, data_dir, list_name, only="boosted")
    return models.split_importance(spark, paths.boosted).select("feature", "importance", "gain")


def top_features(spark: SparkSession, data_dir: str, k: int = TOP_FEATURES,
                 list_name: str = DEFAULT_LIST) -> DataFrame:
    """The ``k`` inputs with most splits, ties by name."""
    table = feature_importance(spark, data_dir, list_name)
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return table.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


@dataclass(frozen=True)
class ForecastReport:
    rows: DataFrame
    comparison_long: DataFrame


def forecast_report_tables(spark: SparkSession, data_dir: str, k: int = TOP_SERIES,
                           list_name: str = DEFAULT_LIST) -> ForecastReport:
    """Actual against forest and boosted forecasts for the top ``k`` series,
    and the long-form comparison behind the error chart."""
    paths = standard_run(spark, data_dir, list_name)
    preds = read_predictions_csv(spark, paths.predictions)
    comparison = read_comparison_csv(spark, paths.comparison)
    chosen = rank_series(preds, k).select("commodity")
    rows = preds.join(sized_broadcast(chosen), "commodity", "left_semi").select(
        "commodity", "arrival_date", "modal_price", "rf_pred", "gbt_pred"
    )
    return ForecastReport(rows=rows, comparison_long=metrics.comparison_long(comparison))


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and forecast prices of the top series; logs the errors by model."""
    report = forecast_report_tables(spark, data_dir)
    log_table("Errors by model", report.comparison_long)
    return report.rows


def check_codes(saved: DataFrame, current: DataFrame, spec: SeriesSpec = NATIONAL) -> None:
    """Raise unless both code tables give every series the same code."""
    keys = list(spec.keys)
    a = saved.select(*keys, F.col(spec.code).alias("_saved"))
    b = current.select(*keys, F.col(spec.code).alias("_current"))
    bad = a.join(b, keys, "full_outer").where(
        ~F.col("_saved").eqNullSafe(F.col("_current"))
    ).limit(1).count()
    if bad:
        raise ValueError("saved series codes do not match the series being scored")


def model_save_reload(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST,
                      tolerance: float = 1e-9) -> DataFrame:
    """Reload both saved models and the code table and score the usable test
    rows again; the predictions must equal those written by training."""
    paths = standard_run(spark, data_dir, list_name)
    saved_codes = spark.read.parquet(paths.codes)
    check_codes(saved_codes, series_codes(inputs.listed_daily(spark, data_dir, list_name)))
    forest = PipelineModel.load(paths.forest)
    boosted = PipelineModel.load(paths.boosted)
    tests = spark.read.parquet(paths.split).where((F.col("split") == "test") & F.col("usable"))
    tests = tests.drop("commodity_code").join(sized_broadcast(saved_codes), "commodity", "left")
    rescored = models.score(boosted, models.score(forest, tests, "rf_pred"), "gbt_pred").select(
        "commodity", "arrival_date", "rf_pred", "gbt_pred"
    )
    written = read_predictions_csv(spark, paths.predictions).select(
        "commodity", "arrival_date", F.col("rf_pred").alias("_rf"), F.col("gbt_pred").alias("_gbt")
    )
    differs = rescored.join(written, ["commodity", "arrival_date"], "left").where(
        (F.abs(F.col("rf_pred") - F.col("_rf")) > tolerance)
        | (F.abs(F.col("gbt_pred") - F.col("_gbt")) > tolerance)
        | F.col("_rf").isNull()
        | F.col("_gbt").isNull()
    )
    if differs.limit(1).count():
        raise ValueError("reloaded models do not reproduce the written predictions")
    return rescored


def forecast_all_eligible(spark: SparkSession, data_dir: str, min_dates: int = MIN_DATES,
                          params: ModelParams | None = None) -> DataFrame:
    """The training job over every commodity with at least ``min_dates`` dates."""
    paths = ensure_run(
        spark, data_dir, f"eligible-{min_dates}",
        lambda: TrainingSetup(eligible_split(spark, data_dir, min_dates)), params,
    )
    return read_comparison_csv(spark, paths.comparison)


def per_state_forecast(spark: SparkSession, data_dir: str, min_dates: int = MIN_DATES,
                       params: ModelParams | None = None) -> DataFrame:
    """The training job over (commodity, state) series with enough dates."""
    paths = ensure_run(
        spark, data_dir, f"state-{min_dates}",
        lambda: TrainingSetup(state_split(spark, data_dir, min_dates), PER_STATE), params,
    )
    return read_comparison_csv(spark, paths.comparison)


def leak_free_reports(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST,
                      cutoff: dt.date = SPLIT_CUTOFF) -> DataFrame:
    """Listed reports, cleaned with medians that end where the test rows start."""
    return cutoff_filter_price_outliers(inputs.uncleaned_listed_reports(spark, data_dir, list_name), cutoff)


def leak_free_setup(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST,
                    cutoff: dt.date = SPLIT_CUTOFF) -> TrainingSetup:
    checkpoint_dir(spark)
    daily = daily_series(leak_free_reports(spark, data_dir, list_name, cutoff)).checkpoint()
    codes = series_codes(daily)
    features = leak_free_features(daily, codes=codes)
    split = common_cutoff_split(features, cutoff).withColumns(
        {"min_price": F.lit(None).cast("double"), "max_price": F.lit(None).cast("double")}
    )
    return TrainingSetup(split, codes=codes)


def leak_free_run(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST,
                  params: ModelParams | None = None) -> RunPaths:
    return ensure_run(spark, data_dir, f"leakfree-{list_name}",
                      lambda: leak_free_setup(spark, data_dir, list_name), params)


def leak_free_train_and_compare(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST,
                                params: ModelParams | None = None) -> DataFrame:
    """The training job without future leaks: lagged same-day inputs,
    pre-cut-off medians and one cut-off date for every series."""
    return read_comparison_csv(spark, leak_free_run(spark, data_dir, list_name, params).comparison)


def next_report_forecast(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST,
                         params: ModelParams | None = None) -> DataFrame:
    """Forecast of each listed series' next report after its last date.

    A future row (last date + 1 day) is appended to every series; its
    history features come from the last reports, as for any other row, and
    the leak-free models saved by the leak-free training job score it.
    """
    paths = leak_free_run(spark, data_dir, list_name, params)
    checkpoint_dir(spark)
    daily = inputs.listed_daily(spark, data_dir, list_name).checkpoint()
    # A last day without a price range takes the range last seen.
    seen = F.when(F.col("min_price").isNotNull() & F.col("max_price").isNotNull(), F.struct("min_price", "max_price"))
    daily = daily.withColumn("_seen", F.last(seen, ignorenulls=True).over(series_window()))
    daily = daily.withColumns({c: F.col(f"_seen.{c}") for c in ("min_price", "max_price")}).drop("_seen")
    last = daily.groupBy("commodity").agg(F.max("arrival_date").alias("last_date"))
    future = last.select(
        "commodity",
        F.date_add("last_date", 1).alias("arrival_date"),
        F.lit(None).cast("double").alias("modal_price"),
        F.lit(None).cast("double").alias("min_price"),
        F.lit(None).cast("double").alias("max_price"),
        F.lit(None).cast("long").alias("n_markets_reporting"),
    )
    codes = spark.read.parquet(paths.codes)
    extended = daily.unionByName(future)
    featured = leak_free_features(extended, NATIONAL, codes)
    targets = future.select("commodity", "arrival_date")
    rows = featured.join(targets, ["commodity", "arrival_date"], "left_semi").where(
        F.col("commodity_code").isNotNull()
    ).withColumn("usable", F.lit(True))
    forest = PipelineModel.load(paths.forest)
    boosted = PipelineModel.load(paths.boosted)
    scored = models.score(boosted, models.score(forest, rows, "rf_pred"), "gbt_pred")
    return scored.join(last, "commodity").select(
        "commodity", "last_date", F.col("lag_1").alias("naive_pred"), "rf_pred", "gbt_pred"
    )


DEFAULT_GRID = tuple((depth, rounds, 0.03) for depth in (6, 4) for rounds in (400, 300, 200, 100))


def parameter_search(spark: SparkSession, data_dir: str, grid=DEFAULT_GRID,
                     list_name: str = DEFAULT_LIST, validation_fraction: float = 0.2) -> DataFrame:
    """Boosted-model settings scored by MAE on a chronological validation
    slice: the last ``validation_fraction`` of each series' usable train rows.

    One row per grid point; ``best`` marks the lowest validation MAE, ties to
    the earlier grid point. A model with fewer rounds is the beginning of one
    with more, so each depth and step size is fitted once, with most rounds.
    """
    split = inputs.listed_split(spark, data_dir, list_name)
    usable_train = split.where((F.col("split") == "train") & usable_column()).drop(
        "position", "n_series", "split"
    )
    inner = chronological_split(usable_train, validation_fraction)
    inner = inner.cache()
    rounds_of: dict[tuple[int, float], int] = {}
    for depth, rounds, step in grid:
        rounds_of[depth, step] = max(rounds, rounds_of.get((depth, step), 0))

    def errors(setting: tuple[int, float]) -> list[float]:
        params = BoostParams(max_iter=rounds_of[setting], max_depth=setting[0], step_size=setting[1])
        fitted = models.boosted_pipeline(params).fit(inner.where("split = 'train'"))
        return fitted.stages[0].trees.errors_by_round(inner.where("split = 'test'"), "modal_price")

    with ThreadPoolExecutor(len(rounds_of)) as pool:
        found = dict(zip(rounds_of, pool.map(errors, rounds_of)))
    inner.unpersist()
    maes = [found[depth, step][rounds - 1] if found[depth, step] else None for depth, rounds, step in grid]
    best = min(range(len(maes)), key=lambda i: (maes[i] is None, maes[i] or 0.0, i))
    rows = [(d, r, s, maes[i], i == best) for i, (d, r, s) in enumerate(grid)]
    return spark.createDataFrame(
        rows, "max_depth INT, n_rounds INT, step_size DOUBLE, val_mae DOUBLE, best BOOLEAN"
    )


@dataclass(frozen=True)
class SpikeResult:
    predictions: DataFrame
    summary: DataFrame


def spike_classifier_result(spark: SparkSession, data_dir: str, threshold: float = 0.1,
                            list_name: str = DEFAULT_LIST) -> SpikeResult:
    """Boosted-trees classifier of next-report jumps, scored on test rows;
    the summary holds the area under ROC and the positive share on test."""
    from mandicast.operators.features import spike_labels

    split = inputs.listed_split(spark, data_dir, list_name)
    labels = spike_labels(inputs.listed_daily(spark, data_dir, list_name), threshold).select(
        "commodity", "arrival_date", "spike"
    )
    rows = split.join(labels, ["commodity", "arrival_date"], "inner").where(
        F.col("spike").isNotNull() & usable_column(FEATURE_COLUMNS, "spike")
    ).withColumn("spike_label", F.col("spike").cast("double"))
    checkpoint_dir(spark)
    rows = rows.checkpoint()
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model = models.spike_classifier_pipeline().fit(train)
    scored = models.positive_probability(model.transform(test))
    auc = models.area_under_roc(scored)
    share = test.agg(F.avg("spike_label")).first()[0]
    summary = spark.createDataFrame(
        [(float(auc), None if share is None else float(share))],
        "area_under_roc DOUBLE, positive_share DOUBLE",
    )
    return SpikeResult(
        predictions=scored.select("commodity", "arrival_date", "spike", "spike_prob"),
        summary=summary,
    )


def spike_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of a jump for every labelled test row; logs how good it is."""
    result = spike_classifier_result(spark, data_dir)
    log_table("Jumps on test rows", result.summary)
    return result.predictions
