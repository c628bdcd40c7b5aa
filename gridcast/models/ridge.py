"""Ridge regression on standardised features, used as a linear baseline for the tree models."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.statistics import has_multiple_values
from gridcast.models.ensembles import with_feature_vector
from gridcast.plans.matrix import FEATURES, split
from gridcast.racing import FEATURE_KEY


def ridge_predictions(matrix: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Predict the test rows with the weights that minimise squared error plus ``penalty`` times squared weights.

    Features are standardised using their non-null training values, and nulls are imputed with the mean.
    """
    train, test = split(matrix)
    stat_exprs = (
        F.struct(
            F.avg(name).alias("mean"),
            F.when(has_multiple_values(name), F.stddev_pop(name)).alias("spread"),
        ).alias(name)
        for name in ("target", *FEATURES)
    )
    stats = train.agg(F.count("*").alias("size"), *stat_exprs).first()
    scaled_features = {
        name: F.zeroifnull((F.col(name) - stats[name].mean) / stats[name].spread)
        for name in FEATURES
        if stats[name].spread
    }
    if not scaled_features or not stats.target.spread:
        mean_predictions = test.select(
            *FEATURE_KEY,
            "target",
            F.lit(stats.target.mean).cast("double").alias("prediction")
        )
        return mean_predictions.filter(F.isnotnull("prediction"))

    # MLlib minimises the mean squared error and divides its penalty by the standard deviation of the target.
    reg_param = penalty * stats.target.spread / stats.size
    regression = LinearRegression(
        labelCol="target", solver="normal", standardization=False, regParam=reg_param
    )
    train, test = (
        with_feature_vector(df.withColumns(scaled_features), list(scaled_features))
        for df in (train, test)
    )
    return (
        regression.fit(train)
        .transform(test)
        .select(*FEATURE_KEY, "target", "prediction")
    )
