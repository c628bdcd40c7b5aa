"""Per-feature attribution of random forest predictions.

Each split on the decision path from root to leaf changes the expected rank. Attributing each change to the
split feature and averaging over the trees decomposes a prediction exactly:
``prediction = baseline + sum(contributions)``.
"""

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.models.ensembles import RankModel, with_feature_vector
from gridcast.models.nodes import Nodes, read_nodes
from gridcast.plans import scoring
from gridcast.racing import FEATURE_KEY, WEEKEND_KEY
from gridcast.shipping import register_module_by_value

register_module_by_value(__name__)


def explain_predictions(model: RankModel, df: DataFrame) -> DataFrame:
    """Return one row per prediction and feature, with the feature's value and its contribution to the prediction.

    A negative ``contribution`` moves the driver towards pole; ``predicted_rank`` 1 is the predicted pole sitter.
    """
    values = F.array(*(F.col(name).cast("double") for name in model.features))
    predictions_df = scoring.with_predicted_rank(
        model.predict(df.withColumn("values", values)), WEEKEND_KEY, df
    )
    baseline = None
    contributions = F.lit(None).cast("array<double>")
    if model.regressor is not None:
        nodes = read_nodes(df.sparkSession, model.regressor)

        @F.pandas_udf("array<double>")
        def contributions_udf(vectors: pd.Series) -> pd.Series:
            return pd.Series(list(_contributions(nodes, np.stack(vectors))))

        baseline = float(nodes.value[nodes.roots].mean())
        contributions = contributions_udf(vector_to_array("features"))
    index = F.col("index")
    return (
        with_feature_vector(predictions_df, model.features)
        .withColumn("contributions", contributions)
        .select(
            "*", F.posexplode(F.lit(list(model.features))).alias("index", "feature")
        )
        .select(
            *FEATURE_KEY,
            "prediction",
            "predicted_rank",
            F.lit(baseline).cast("double").alias("baseline"),
            "feature",
            F.get("values", index).alias("feature_value"),
            F.get("contributions", index).alias("contribution"),
        )
    )


def _contributions(nodes: Nodes, vectors: np.ndarray) -> np.ndarray:
    """Compute feature contributions with a level-by-level traversal, vectorized over all rows and trees."""
    num_rows, num_features = vectors.shape
    row_ids = np.arange(num_rows)[:, None]
    totals = np.zeros(num_rows * num_features)
    node = np.tile(nodes.roots, (num_rows, 1))
    while (nodes.left[node] != node).any():
        feature = nodes.feature[node]
        child = np.where(
            vectors[row_ids, feature] <= nodes.threshold[node],
            nodes.left[node],
            nodes.right[node],
        )
        delta = nodes.value[child] - nodes.value[node]
        totals += np.bincount(
            (row_ids * num_features + feature).ravel(), delta.ravel(), totals.size
        )
        node = child
    return totals.reshape(num_rows, num_features) / len(nodes.roots)
