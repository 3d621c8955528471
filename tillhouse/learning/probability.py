"""Probability estimation for binary classification."""

from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def with_probability(
    df: DataFrame,
    output_col: str,
    classifier: ProbabilisticClassifier,
    training: DataFrame,
    label: str,
) -> DataFrame:
    """Fit a classifier on the ``features`` vector of ``training`` and add the probability that ``label`` is true.

    If the training data lacks either class, the features carry no signal. Every row then gets the positive
    rate of the training data, Laplace-smoothed toward 0.5.
    """
    positives, negatives = training.selectExpr(
        f"count_if({label})", f"count_if(NOT {label})"
    ).first()
    if not positives or not negatives:
        return df.withColumn(
            output_col, lit((positives + 1) / (positives + negatives + 2))
        )
    model = classifier.fit(
        training.selectExpr("features", f"CAST({label} AS DOUBLE) AS label")
    )
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
