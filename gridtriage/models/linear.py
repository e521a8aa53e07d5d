"""Linear and logistic regression with MLlib, with support for missing feature values."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    get,
    isnull,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
    zip_with,
)

from gridtriage.session import run_concurrently
from gridtriage.sources.workspace import checkpoint

NUM_FOLDS = 4
# Light regularization keeps the fit solvable when features are collinear.
REG_PARAM = 1e-3


def build_feature_array(features: Sequence[Column | str]) -> Column:
    """Fill null features with 0 and append missing-value indicators, so no row is dropped."""
    values = [zeroifnull(feature) for feature in features]
    null_flags = [isnull(feature).cast("int") for feature in features]
    return array(*values, *null_flags).cast("array<double>")


def with_out_of_fold_prediction(
    equipment: DataFrame, feature_cols: Sequence[str], label: Column, default: float
) -> DataFrame:
    """Add an out-of-fold `prediction` of the label to a DataFrame with one row per equip.

    Equipment is hashed into folds, and each fold is predicted by a linear regression trained on the
    labelled rows of the other folds. If those have no labels, the prediction is `default`.
    """
    df = checkpoint(equipment).withColumns(
        {
            "_fold": pmod(xxhash64("equip"), lit(NUM_FOLDS)).cast("int"),
            "_features": build_feature_array(feature_cols),
        }
    )
    labelled_df = df.filter(label.isNotNull()).select(
        "_fold",
        array_to_vector(col("_features")).alias("features"),
        label.alias("label"),
    )

    def fit_excluding_fold(fold: int) -> tuple[float, list[float]]:
        train_df = labelled_df.filter(col("_fold") != fold)
        if train_df.isEmpty():
            return default, [0.0] * (2 * len(feature_cols))
        model = LinearRegression(solver="normal", regParam=REG_PARAM).fit(train_df)
        return model.intercept, model.coefficients.toArray().tolist()

    fold_params = run_concurrently(
        df.sparkSession,
        [partial(fit_excluding_fold, fold) for fold in range(NUM_FOLDS)],
    )
    intercept, weights = (
        get(lit(list(by_fold)), "_fold") for by_fold in zip(*fold_params)
    )
    terms = zip_with("_features", weights, lambda feature, weight: feature * weight)
    prediction = aggregate(terms, intercept, lambda acc, term: acc + term)
    return df.withColumn("prediction", prediction).drop("_fold", "_features")


def with_probability(
    df: DataFrame, train_df: DataFrame, features_col: str, label_col: str
) -> DataFrame:
    """Add the positive-class `probability` from a logistic regression fitted on `train_df`.

    `features_col` names an array column. Duplicate training rows are merged into one weighted row,
    so with low-cardinality features the cost per iteration does not grow with the fleet. If the
    training data does not contain both classes, every row gets the Laplace-smoothed positive rate.
    """
    label = col(label_col).cast("int").alias("label")
    weighted_df = train_df.groupBy(features_col, label).count()
    examples = checkpoint(weighted_df.sortWithinPartitions(features_col, "label"))
    class_counts = dict(examples.groupBy("label").sum("count").collect())
    if len(class_counts) < 2:
        positive_rate = (class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2)
        return df.withColumn("probability", lit(positive_rate))

    vector_col = {"_vector": array_to_vector(col(features_col).cast("array<double>"))}
    estimator = LogisticRegression(
        featuresCol="_vector", weightCol="count", regParam=REG_PARAM
    )
    predictions = estimator.fit(examples.withColumns(vector_col)).transform(
        df.withColumns(vector_col)
    )
    # Round away floating-point noise in the fit, which depends on task completion order.
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    return predictions.select(*df.columns, probability.alias("probability"))
