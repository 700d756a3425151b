"""Tree models over the feature table, as stages of Spark ML pipelines.

One pooled model per algorithm is fitted over all series, with the 18 inputs
of :data:`mandicast.config.FEATURE_COLUMNS` as plain numbers (the series code
is not declared categorical). Training data is the daily feature table, one
row per series and day, so it stays small while the report table grows.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mandicast.config import FEATURE_COLUMNS, BoostParams, ForestParams
from mandicast.operators.boosting import BoostedTrees, LeafwiseParams, fit_leafwise
from mandicast.operators.forest import fit_forest

VECTOR = "features_vec"


def assembler(columns=FEATURE_COLUMNS) -> VectorAssembler:
    """Inputs in model order; nulls become NaN so any row can be scored
    (callers null out predictions of rows that were not usable)."""
    return VectorAssembler(inputCols=list(columns), outputCol=VECTOR, handleInvalid="keep")


class TreesModel(Model, HasInputCols, HasPredictionCol, MLWritable, MLReadable):
    """Fitted trees as a pipeline stage; saved with their nodes as a Parquet table."""

    trees: BoostedTrees

    def _transform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.getPredictionCol(), self.trees.forecast(complete=False))

    def write(self) -> MLWriter:
        return _TreesWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TreesReader()


class _TreesWriter(MLWriter):
    def __init__(self, model: TreesModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.trees.save(self.sparkSession, f"{path}/data")


class _TreesReader(MLReader):
    def load(self, path: str) -> TreesModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = TreesModel()
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        model.trees = BoostedTrees.load(self.sparkSession, f"{path}/data", model.getInputCols())
        return model


class TreesEstimator(Estimator):
    """Fits a forest or boosted trees, by the kind of its settings."""

    def __init__(self, params: ForestParams | BoostParams, label: str, prediction: str, columns=FEATURE_COLUMNS):
        super().__init__()
        self.settings, self.label, self.prediction, self.columns = params, label, prediction, list(columns)

    def _fit(self, train: DataFrame) -> TreesModel:
        # Rows that agree in all of these are the same to a model.
        order, how = [*self.columns, self.label], self.settings
        if isinstance(how, ForestParams):
            trees = fit_forest(train, self.columns, self.label, order, how)
        else:
            any_leaf = LeafwiseParams(how.max_iter, how.step_size, 2**how.max_depth, how.max_depth,
                                      how.min_instances_per_node, how.max_bins)
            trees = fit_leafwise(train, self.columns, self.label, order, any_leaf)
        model = TreesModel()
        model._set(inputCols=self.columns, predictionCol=self.prediction)
        model.trees = trees
        return model


def forest_pipeline(params: ForestParams, label: str = "modal_price",
                    prediction: str = "rf_pred") -> Pipeline:
    return Pipeline(stages=[TreesEstimator(params, label, prediction)])


def boosted_pipeline(params: BoostParams, label: str = "modal_price",
                     prediction: str = "gbt_pred") -> Pipeline:
    return Pipeline(stages=[TreesEstimator(params, label, prediction)])


def score(model: PipelineModel, rows: DataFrame, prediction: str, usable: str = "usable") -> DataFrame:
    """Rows with ``prediction`` added, null where ``usable`` is false."""
    scored = model.transform(rows)
    return scored.withColumn(prediction, F.when(F.col(usable), F.col(prediction)))


def tree_node_table(spark: SparkSession, model_path: str) -> DataFrame:
    """Nodes of a saved tree model: one row per tree node."""
    return spark.read.parquet(f"{model_path}/stages/0_*/data")


def split_importance(spark: SparkSession, model_path: str, columns=FEATURE_COLUMNS) -> DataFrame:
    """Per input: ``importance`` (split nodes over all trees) and ``gain``.

    ``gain`` is how much the input's splits lower the squared error over the
    total of all inputs, so gains sum to 1. Inputs never split on get 0 for both.
    """
    splits = tree_node_table(spark, model_path).where(F.col("feature").isNotNull())
    per_input = splits.groupBy("feature").agg(F.count(F.lit(1)).alias("importance"), F.sum("gain").alias("drop"))
    names = spark.createDataFrame(list(enumerate(columns)), "idx INT, feature STRING")
    joined = names.join(per_input, "feature", "left")
    # 18 rows, one per input: the total is a window over that small table.
    total = F.sum(F.coalesce(F.col("drop"), F.lit(0.0))).over(Window.partitionBy())
    return joined.select(
        "idx",
        "feature",
        F.coalesce(F.col("importance"), F.lit(0)).cast("long").alias("importance"),
        F.coalesce(F.try_divide(F.col("drop"), total), F.lit(0.0)).alias("gain"),
    )


def spike_classifier_pipeline(max_depth: int = 6, max_iter: int = 50, step_size: float = 0.1,
                              seed: int = 42) -> Pipeline:
    classifier = GBTClassifier(
        featuresCol=VECTOR,
        labelCol="spike_label",
        maxDepth=max_depth,
        maxIter=max_iter,
        stepSize=step_size,
        seed=seed,
        checkpointInterval=10,
    )
    return Pipeline(stages=[assembler(), classifier])


def positive_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("spike_prob", vector_to_array("probability")[1])


def area_under_roc(scored: DataFrame) -> float:
    return BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="spike_label", metricName="areaUnderROC"
    ).evaluate(scored)
