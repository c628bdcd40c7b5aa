"""Build model input from the feature table: label-encode names, drop qualifying columns and split by season."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.statistics import correlation, approx_quantiles
from gridcast.operators.groups import with_row_number
from gridcast.operators.joins import null_safe_join
from gridcast.plans.features import FEATURE_TABLE_TYPES
from gridcast.racing import DEFAULT_HOLDOUT, FEATURE_KEY
from gridcast.scratch import materialize

TARGET = "session_rank_q"
TRAIN, TEST = "train", "test"

# Maps each categorical column to its label-encoded column.
CODE_COLUMNS = {
    "driver": "driver_code",
    "team_name": "team_code",
    "event_name": "event_code",
}

# Columns ending in _q come from the session being predicted and would leak the target.
# Columns ending in _sq come from a different session, so they are kept.
FEATURES = (
    *CODE_COLUMNS.values(),
    *(
        name
        for name in FEATURE_TABLE_TYPES
        if name not in FEATURE_KEY and not name.endswith("_q")
    ),
)

# Features that can still leak data from qualifying or later: whole-weekend readings, and the sprint sessions,
# which in some seasons were run after qualifying.
LATE_FEATURES = (
    "max_speed_st",
    "weekend_rain_flag",
    "avg_pre_quali_temp",
    *(name for name in FEATURES if name.endswith(("_sq", "_ss"))),
)


def build_label_codes(features: DataFrame) -> DataFrame:
    """Assign a zero-based code to every driver, team and event name, in code point order.

    The mapping stays a DataFrame, because its cardinality can be too high to store in a model or to broadcast.
    """
    labels = features.unpivot([], list(CODE_COLUMNS), "column_name", "label_text")
    label_counts = materialize(
        labels.groupBy("column_name", "label_text").agg(
            F.count("*").alias("row_count")
        ),
        "names",
    )
    return with_row_number(
        label_counts, ["column_name"], ["label_text"], "place"
    ).select(
        "column_name", "label_text", (F.col("place") - 1).alias("code"), "row_count"
    )


def encode(features: DataFrame, codes: DataFrame) -> DataFrame:
    """Label-encode feature rows and select the key, ``target`` and model features. Unseen labels get a null code."""
    for column in CODE_COLUMNS:
        features = with_label_code(features, codes, column)
    return features.select(*FEATURE_KEY, F.col(TARGET).alias("target"), *FEATURES)


def with_label_code(df: DataFrame, codes: DataFrame, column: str) -> DataFrame:
    """Add the label code for the categorical ``column``."""
    return null_safe_join(df, _get_column_codes(codes, column), [column])


def decode(df: DataFrame, codes: DataFrame, column: str) -> DataFrame:
    """Restore the categorical ``column`` from its label code."""
    return null_safe_join(df, _get_column_codes(codes, column), [CODE_COLUMNS[column]])


def build_training_matrix(
    features: DataFrame, codes: DataFrame, holdout: int = DEFAULT_HOLDOUT
) -> DataFrame:
    """Encode the rows that have a target and assign each to a split.

    Seasons before ``holdout`` are ``train``, the holdout season is ``test`` and later seasons are dropped.
    """
    labelled = features.filter(F.isnotnull(TARGET) & (F.col("season") <= holdout))
    split_name = F.when(F.col("season") < holdout, TRAIN).otherwise(TEST)
    return encode(labelled, codes).select(
        *FEATURE_KEY, split_name.alias("split_name"), "target", *FEATURES
    )


def split(matrix: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the matrix into its training and test sets."""
    return matrix.filter(F.col("split_name") == TRAIN), matrix.filter(
        F.col("split_name") == TEST
    )


def compute_target_correlation(
    df: DataFrame, feature_columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's correlation with the target over the rows where the feature is not null."""
    non_null_values = _unpivot_features(df, "target", feature_columns).filter(
        F.isnotnull("value")
    )
    correlations = non_null_values.groupBy("feature").agg(
        F.count("*").alias("pairs"), correlation("value", "target").alias("correlation")
    )
    feature_names = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(feature_columns))).alias("feature")
    )
    return feature_names.join(correlations, "feature", "left").fillna({"pairs": 0})


def profile_features(
    matrix: DataFrame, feature_columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the null count, range, mean and approximate quartiles per split and feature."""
    return (
        _unpivot_features(matrix, "split_name", feature_columns)
        .groupBy("split_name", "feature")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("value")).alias("null_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            *approx_quantiles("value", (25, 50, 75)),
        )
    )


def _get_column_codes(codes: DataFrame, column: str) -> DataFrame:
    column_codes = codes.filter(F.col("column_name") == column)
    return column_codes.select(
        F.col("label_text").alias(column), F.col("code").alias(CODE_COLUMNS[column])
    )


def _unpivot_features(
    df: DataFrame, id_column: str, feature_columns: Sequence[str]
) -> DataFrame:
    unpivoted = df.unpivot([id_column], list(feature_columns), "feature", "value")
    return unpivoted.withColumn("value", F.col("value").cast("double"))
