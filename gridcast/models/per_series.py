"""Train a separate random forest for each series.

Most series have a few hundred rows and are fitted in parallel, each within a single task. Larger series are split
into blocks and trained together, with one distributed aggregation of the block histograms per tree level. Both paths
produce the same :class:`~gridcast.models.forests.Forest` for a given series.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast import settings
from gridcast.models.ensembles import DEPTH, MISSING, TREES
from gridcast.models.forests import Forest, bootstrap_weights
from gridcast.operators.groups import top_n_per_group, split_by_group_size
from gridcast.operators.joins import null_safe_join
from gridcast.plans import scoring
from gridcast.plans.matrix import FEATURES, TRAIN, split
from gridcast.racing import FEATURE_KEY, SERIES_KEY
from gridcast.scratch import Succession, materialize, self_contained
from gridcast.shipping import register_module_by_value

register_module_by_value(__name__)

# A task holds a few numbers per tree and row in memory, a few hundred megabytes at this limit.
MAX_ROWS_IN_TASK = 50_000
# Training rows sampled per series to compute the quantile bins. The trees are still fitted on all training rows.
BINNING_ROWS = 1000
_RESULT_COLUMNS = [*FEATURE_KEY, "target"]


def per_series_backtest(
    matrix: DataFrame, trees: int = TREES, depth: int = DEPTH, seed: int = 1
) -> DataFrame:
    """Compare forest accuracy with a mean baseline, returning one row per series that has training and test rows."""
    train, _ = split(matrix)
    train_stats = train.groupBy("series_id").agg(
        F.count("*").alias("train_rows"), F.avg("target").alias("mean")
    )
    predictions = null_safe_join(
        predict_per_series(matrix, trees, depth, seed), train_stats, ["series_id"]
    )
    model_predictions = predictions.withColumnsRenamed(
        {"target": "true_rank", "prediction": "forest"}
    ).unpivot(
        [*FEATURE_KEY, "true_rank"], ["forest", "mean"], "model_name", "prediction"
    )
    is_forest = F.col("model_name") == "forest"
    return (
        scoring.compute_accuracy(
            scoring.compute_weekend_results(model_predictions),
            ["series_id", "model_name"],
        )
        .join(train_stats, "series_id")
        .groupBy(
            "series_id", "train_rows", F.col("scores").alias("test_rows"), "weekends"
        )
        .agg(
            F.max(F.when(~is_forest, F.col("mae"))).alias("baseline_mae"),
            F.max(F.when(is_forest, F.col("mae"))).alias("mae"),
            F.max(F.when(is_forest, F.col("hits"))).alias("hits"),
        )
    )


def predict_per_series(
    matrix: DataFrame, trees: int = TREES, depth: int = DEPTH, seed: int = 1
) -> DataFrame:
    """Return the key, ``target`` and ``prediction`` of each test row whose series has training rows."""
    spark = matrix.sparkSession
    rows = matrix.select(
        *_RESULT_COLUMNS,
        (F.col("split_name") == TRAIN).alias("is_train"),
        F.xxhash64(F.lit(seed), *FEATURE_KEY).alias("draw"),
        F.array(
            *(
                F.coalesce(F.col(name).cast("double"), F.lit(MISSING))
                for name in FEATURES
            )
        ).alias("features"),
    )
    max_rows = min(MAX_ROWS_IN_TASK, settings.max_group_rows(spark))
    small_df, skewed_df = split_by_group_size(rows, SERIES_KEY, max_rows=max_rows)
    by_series = small_df.repartition(
        settings.compute_task_count(spark), *SERIES_KEY
    ).groupBy(*SERIES_KEY)
    predictions = by_series.applyInPandas(
        lambda pdf: _predict_in_task(pdf, trees, depth), _result_schema(rows)
    )
    return (
        predictions
        if skewed_df is None
        else predictions.union(_predict_by_blocks(skewed_df, trees, depth, max_rows))
    )


def _predict_in_task(rows: pd.DataFrame, trees: int, depth: int) -> pd.DataFrame:
    train = rows[rows["is_train"]]
    test = rows[~rows["is_train"]]
    if train.empty or test.empty:
        return pd.DataFrame()
    forest = Forest.seeded(
        np.stack(train.nsmallest(BINNING_ROWS, "draw")["features"]), trees
    )
    for _ in range(depth):
        forest = forest.deepened(_compute_histograms(forest, train))
    return _predict_rows(forest, test)


@self_contained
def _predict_by_blocks(
    rows: DataFrame, trees: int, depth: int, block_rows: int
) -> DataFrame:
    def init_forest(sample: pd.DataFrame) -> pd.DataFrame:
        return (
            sample[[*SERIES_KEY]]
            .head(1)
            .assign(
                forest=[Forest.seeded(np.stack(sample["features"]), trees).to_bytes()]
            )
        )

    block_counts = rows.groupBy(*SERIES_KEY).agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    grouped = null_safe_join(rows, block_counts, SERIES_KEY).groupBy(
        *SERIES_KEY, "is_train", F.pmod("draw", "blocks").alias("block")
    )
    blocks = materialize(
        grouped.agg(F.collect_list(F.struct(*rows.columns)).alias("rows")), "blocks"
    )

    schema = rows.select(*SERIES_KEY).schema.add("forest", "binary")
    checkpointer = Succession("forests")
    samples = top_n_per_group(
        rows.where("is_train"), SERIES_KEY, ["draw"], BINNING_ROWS
    )
    forests = checkpointer.replace(
        samples.groupBy(*SERIES_KEY).applyInPandas(init_forest, schema)
    )
    cell_schema = (
        rows.select(*SERIES_KEY)
        .schema.add("cell", "long")
        .add("weight", "double")
        .add("total", "double")
    )
    for _ in range(depth):
        cells = (
            blocks.where("is_train")
            .join(forests, *SERIES_KEY)
            .mapInArrow(partial(_map_blocks, _compute_histogram_cells), cell_schema)
        )
        sums = cells.groupBy(*SERIES_KEY, "cell").agg(
            F.sum("weight").alias("weight"), F.sum("total").alias("total")
        )
        forests = checkpointer.replace(
            sums.groupBy(*SERIES_KEY)
            .cogroup(forests.groupBy(*SERIES_KEY))
            .applyInPandas(_grow_next_level, schema)
        )
    test_blocks = blocks.where("NOT is_train").join(forests, *SERIES_KEY)
    return test_blocks.mapInArrow(
        partial(_map_blocks, _predict_rows), _result_schema(rows)
    )


def _map_blocks(
    function, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for forest, rows in zip(batch["forest"], batch["rows"]):
            result = function(
                Forest.from_bytes(forest.as_py()),
                pa.Table.from_struct_array(rows.values).to_pandas(),
            )
            yield pa.RecordBatch.from_pandas(result, preserve_index=False)


def _compute_histograms(forest: Forest, rows: pd.DataFrame) -> np.ndarray:
    weights = bootstrap_weights(rows["draw"].to_numpy(), forest.trees)
    return forest.histograms(
        np.stack(rows["features"]), rows["target"].to_numpy(), weights
    )


def _compute_histogram_cells(forest: Forest, rows: pd.DataFrame) -> pd.DataFrame:
    weight, total = _compute_histograms(forest, rows).reshape(2, -1)
    cell = np.flatnonzero(weight)
    return pd.DataFrame(
        {
            "series_id": rows["series_id"][0],
            "cell": cell,
            "weight": weight[cell],
            "total": total[cell],
        }
    )


def _grow_next_level(cells: pd.DataFrame, series: pd.DataFrame) -> pd.DataFrame:
    forest = Forest.from_bytes(series["forest"][0])
    histograms = np.zeros((2, *forest.histogram_shape))
    histograms.reshape(2, -1)[:, cells["cell"]] = (
        cells[["weight", "total"]].to_numpy().T
    )
    return series.assign(forest=[forest.deepened(histograms).to_bytes()])


def _predict_rows(forest: Forest, rows: pd.DataFrame) -> pd.DataFrame:
    return rows[_RESULT_COLUMNS].assign(
        prediction=forest.predict(np.stack(rows["features"]))
    )


def _result_schema(rows: DataFrame) -> StructType:
    return rows.select(*_RESULT_COLUMNS).schema.add("prediction", "double")
