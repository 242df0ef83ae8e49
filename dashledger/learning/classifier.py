"""Distributed logistic regression shared by the early-trash and workspace-tier models."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    map_from_arrays,
    when,
)

from dashledger.sources.scratch import scratch_path

# Dataset splits. The model is fitted on TRAIN rows only; TEST rows are held out for evaluation.
TRAIN = "train"
TEST = "test"

_MAX_ITERATIONS = 40
_TOLERANCE = 1e-3


def predict_class_probabilities(
    df: DataFrame, features: Column, label: Column, classes: list, penalty: float
) -> DataFrame:
    """Fit a model for ``label`` on the rows whose ``split_name`` is TRAIN, and add ``probabilities`` to all rows.

    The new column maps each of ``classes`` to its probability. ``penalty`` is the precision of a Gaussian
    prior on the weights, so its effect shrinks as the training set grows. If the training set has fewer than
    two classes, every row gets the Laplace-smoothed class priors instead.
    """
    is_training = col("split_name") == TRAIN
    class_counts = (
        df.filter(is_training)
        .agg(*(count_if(label == value) for value in classes))
        .first()
    )
    seen_classes = [
        value for value, count in zip(classes, class_counts, strict=True) if count
    ]
    if len(seen_classes) < 2:
        priors = [
            (count + 1) / (sum(class_counts) + len(classes)) for count in class_counts
        ]
        return df.withColumn(
            "probabilities", map_from_arrays(lit(classes), lit(priors))
        )

    features_df = df.withColumn("features", features)
    label_index = coalesce(
        *(
            when(label == value, float(index))
            for index, value in enumerate(seen_classes)
        )
    )
    estimator = LogisticRegression(
        regParam=penalty / sum(class_counts),
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    # Save and reload the model: a newly fitted one references the session, which cannot always be serialized to tasks.
    path = scratch_path(df.sparkSession, "model")
    estimator.fit(
        features_df.filter(is_training).select("features", label_index.alias("label"))
    ).save(path)
    model = LogisticRegressionModel.load(path)
    model_probs = vector_to_array(col("probability"))
    class_probs = [
        model_probs[seen_classes.index(value)] if value in seen_classes else lit(0.0)
        for value in classes
    ]
    probabilities = map_from_arrays(lit(classes), array(*class_probs))
    return model.transform(features_df).select(
        *df.columns, probabilities.alias("probabilities")
    )
