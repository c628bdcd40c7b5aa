"""Distributed training and scoring of MLlib tree ensembles."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast import settings
from gridcast.concurrency import run_concurrently
from gridcast.models.bagging import supports_block_bagging, fit_forest
from gridcast.models.boosting import fit_boosters, supports_block_boosting
from gridcast.racing import FEATURE_KEY
from gridcast.scratch import checkpoint

TREES = 150
DEPTH = 4
LEARNING_RATE = 0.05

# Sentinel for missing feature values. It is lower than any rank or gap, so a single split can isolate them.
MISSING = -1

# MLlib aggregates histograms for as many nodes per pass as its memory budget allows. At or above this row count, more
# passes with histograms that fit in the CPU cache are faster than fewer passes with a cache miss on every row.
MANY_ROWS = 50_000
_CORE_CACHE_MB = 1

# Minimum row count at which the speedup from boosting over cached columnar blocks outweighs the Python task overhead.
BLOCK_BOOSTING_ROWS = 100_000
# The equivalent threshold for random forests.
BLOCK_FOREST_ROWS = 100_000


def forest(
    trees: int = TREES, depth: int = DEPTH, seed: int = 1
) -> RandomForestRegressor:
    """Build a random forest regressor that considers every feature at every split."""
    return RandomForestRegressor(
        labelCol="target",
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="all",
        seed=seed,
    )


def build_booster(trees: int = TREES, seed: int = 1, **overrides) -> GBTRegressor:
    """Build a gradient-boosted tree regressor with squared loss."""
    return GBTRegressor(
        labelCol="target",
        maxIter=trees,
        maxDepth=DEPTH,
        stepSize=LEARNING_RATE,
        lossType="squared",
        seed=seed,
    ).setParams(**overrides)


def build_standard_ensembles(trees: int = TREES) -> dict[str, Estimator]:
    """Build the four estimators to compare: a random forest and three boosters (plain, subsampled, larger leaves)."""
    return {
        "forest": forest(trees),
        "boost_a": build_booster(trees, seed=67),
        "boost_b": build_booster(trees, subsamplingRate=0.8),
        "boost_c": build_booster(trees, minInstancesPerNode=20),
    }


def build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column. Missing values are filled with ``MISSING``, so no rows are dropped."""
    return build_assembler(features).transform(df.fillna(MISSING, list(features)))


@dataclass(frozen=True)
class RankModel:
    """A fitted regressor with its feature columns and training partition count.

    If the training set was empty, ``regressor`` is ``None`` and ``predict`` returns no rows.
    """

    regressor: Model | None
    features: Sequence[str]
    training_partitions: int

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, the expected qualifying rank."""
        if self.regressor is None:
            return df.limit(0).withColumn("prediction", F.lit(None).cast("double"))
        return self.regressor.transform(with_feature_vector(df, self.features)).drop(
            "features"
        )


class TrainingSet:
    """Training rows with a ``target``, partitioned, sorted and checkpointed once for reuse across fits.

    MLlib samples rows by partition and position. Here both depend only on the row keys, row count and settings,
    so fits are deterministic across clusters and task retries.
    """

    def __init__(self, df: DataFrame, features: Sequence[str]):
        self.features = tuple(features)
        self.partitions = settings.training_partitions(df.sparkSession, df.count())
        key = [name for name in FEATURE_KEY if name in df.columns]
        sorted_df = df.repartition(self.partitions, *key).sortWithinPartitions(*key)
        self._vectors = checkpoint(
            with_feature_vector(sorted_df, self.features).select("features", "target")
        )
        self.size, self.mean_target = self._vectors.agg(
            F.count("*"), F.avg("target")
        ).first()

    def fit(self, estimator: Estimator) -> RankModel:
        if self._in_blocks(estimator):
            return self._boost([estimator])[0]
        if self.size >= BLOCK_FOREST_ROWS and supports_block_bagging(estimator):
            return RankModel(
                fit_forest(self._vectors, self.size, estimator),
                self.features,
                self.partitions,
            )
        if self.size >= MANY_ROWS:
            estimator = _limit_nodes_per_pass(estimator)
        return RankModel(
            estimator.fit(self._vectors) if self.size else None,
            self.features,
            self.partitions,
        )

    def fit_all(self, estimators: Mapping[str, Estimator]) -> dict[str, RankModel]:
        """Fit the estimators concurrently, since a single fit leaves the cluster idle between its many short jobs.

        On large tables, the boosters share passes over the data instead.
        """
        boosters = {
            name: estimator
            for name, estimator in estimators.items()
            if self._in_blocks(estimator)
        }
        models = (
            dict(zip(boosters, self._boost(list(boosters.values()))))
            if boosters
            else {}
        )
        fits = {
            name: partial(self.fit, estimator)
            for name, estimator in estimators.items()
            if name not in boosters
        }
        models |= zip(
            fits, run_concurrently(self._vectors.sparkSession, *fits.values())
        )
        return {name: models[name] for name in estimators}

    def _in_blocks(self, estimator: Estimator) -> bool:
        return self.size >= BLOCK_BOOSTING_ROWS and supports_block_boosting(estimator)

    def _boost(self, boosters: Sequence[GBTRegressor]) -> list[RankModel]:
        regressors = fit_boosters(self._vectors, self.size, boosters)
        return [
            RankModel(regressor, self.features, self.partitions)
            for regressor in regressors
        ]


def predict_all(
    models: Mapping[str, RankModel], df: DataFrame, key: Sequence[str] = FEATURE_KEY
) -> DataFrame:
    """Return predictions from models fitted together, in the long format that :mod:`gridcast.plans.scoring` expects.

    The input is read and assembled once, then scored by every model.
    """
    regressors = {
        name: model.regressor
        for name, model in models.items()
        if model.regressor is not None
    }
    df = with_feature_vector(df, next(iter(models.values())).features)
    scores = []
    for index, (name, regressor) in enumerate(regressors.items()):
        df = regressor.transform(df).withColumnRenamed(
            "prediction", f"prediction_{index}"
        )
        scores += [F.lit(name), F.col(f"prediction_{index}")]
    by_model = F.explode(F.create_map(*scores).cast("map<string,double>")).alias(
        "model_name", "prediction"
    )
    return df.select("*", by_model).select(
        "model_name", *key, F.col("target").alias("true_rank"), "prediction"
    )


def _limit_nodes_per_pass(estimator: Estimator) -> Estimator:
    """Cap a forest's memory budget so that it grows the same trees with fewer nodes per pass.

    Forests that subsample features are returned unchanged, because the cap would change which features are sampled.
    """
    if (
        isinstance(estimator, RandomForestRegressor)
        and estimator.getFeatureSubsetStrategy() == "all"
    ):
        return estimator.copy({estimator.maxMemoryInMB: _CORE_CACHE_MB})
    return estimator
