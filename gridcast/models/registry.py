"""Save and load fitted models so that other applications can score without retraining."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from gridcast.concurrency import run_concurrently
from gridcast.filesystem import Location
from gridcast.models.ensembles import RankModel, build_assembler
from gridcast.sources.versions import VersionStore

_PARTITIONS_FILE = "training-partitions.json"


@dataclass(frozen=True)
class ModelBundle:
    """Models that were fitted together, with any name codes required to encode their input."""

    models: Mapping[str, RankModel]
    codes: DataFrame | None = None

    def save(self, store: VersionStore) -> None:
        """Write a new version. Each model is saved as an MLlib pipeline whose first stage lists its features."""
        with store.new() as version_path:
            write_tasks = [
                partial(_as_pipeline(model).save, f"{version_path}/models/{name}")
                for name, model in self.models.items()
            ]
            if self.codes is not None:
                write_tasks.append(
                    partial(self.codes.write.parquet, f"{version_path}/codes")
                )
            run_concurrently(store.spark, *write_tasks)
            partitions = {
                name: model.training_partitions for name, model in self.models.items()
            }
            Location(store.spark, f"{version_path}/{_PARTITIONS_FILE}").write(
                json.dumps(partitions).encode()
            )

    @classmethod
    def load(cls, store: VersionStore) -> "ModelBundle":
        """Load the latest complete version."""
        spark = store.spark
        version_path = _get_latest_version_path(store)
        partitions = json.loads(
            Location(spark, f"{version_path}/{_PARTITIONS_FILE}").read()
        )
        load_tasks = (
            partial(_load_model, f"{version_path}/models/{name}", count)
            for name, count in partitions.items()
        )
        return cls(
            dict(zip(partitions, run_concurrently(spark, *load_tasks))),
            _load_codes(spark, version_path),
        )

    @staticmethod
    def load_codes(store: VersionStore) -> DataFrame | None:
        """Load the name codes of the latest complete version without loading its models."""
        return _load_codes(store.spark, _get_latest_version_path(store))


def _get_latest_version_path(store: VersionStore) -> str:
    if (version_path := store.latest()) is None:
        raise FileNotFoundError(f"No model has been saved in {store.folder}.")
    return version_path


def _load_codes(spark: SparkSession, version_path: str) -> DataFrame | None:
    return (
        spark.read.parquet(f"{version_path}/codes")
        if Location(spark, f"{version_path}/codes").exists()
        else None
    )


def _as_pipeline(model: RankModel) -> PipelineModel:
    return PipelineModel(
        [
            stage
            for stage in (build_assembler(model.features), model.regressor)
            if stage is not None
        ]
    )


def _load_model(path: str, training_partitions: int) -> RankModel:
    assembler, *regressors = PipelineModel.load(path).stages
    return RankModel(
        regressors[0] if regressors else None,
        tuple(assembler.getInputCols()),
        training_partitions,
    )
