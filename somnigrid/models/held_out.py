"""Out-of-fold prediction with cross-validation grouped by subject.

Minutes from the same subject are highly correlated, so a model must be evaluated on subjects that were excluded
from training. Subjects are split into folds, and each fold is predicted by a model trained on the remaining folds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from somnigrid.operators.shares import SubjectShares
from somnigrid.operators.stack import union_by_name
from somnigrid.session import map_concurrently
from somnigrid.storage import checkpoint_to_shared_storage

NUM_FOLDS = 3

# A learner takes training and test DataFrames, both with ``features``, and returns the latter with a ``prediction``.
Learner = Callable[[DataFrame, DataFrame], DataFrame]


def balanced_gaussian_classifier(training: DataFrame, unseen: DataFrame) -> DataFrame:
    """Fit Gaussian naive Bayes in one pass and predict ``unseen``, using uniform priors to offset class imbalance."""
    model = NaiveBayes(
        modelType="gaussian", probabilityCol="", rawPredictionCol=""
    ).fit(training)
    model.setThresholds(np.exp(model.pi.toArray()).tolist())
    # Predictions are indices into the classes seen in training, so map them back to labels.
    (classes,) = training.selectExpr("sort_array(collect_set(label))").first()
    return model.transform(unseen).withColumn(
        "prediction", lit(classes)[col("prediction").cast("int")]
    )


def ridge_regression(training: DataFrame, unseen: DataFrame) -> DataFrame:
    """Fit lightly regularised least squares in one pass using the normal equations, and predict ``unseen``."""
    return (
        LinearRegression(solver="normal", regParam=0.01).fit(training).transform(unseen)
    )


def predict_held_out(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    learner: Learner,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Add an out-of-fold ``prediction`` to every row, labelled or not. It is null if no other subject has labels.

    ``features`` and ``label`` are SQL expressions. Features must not be null.
    """
    feature_vector = array_to_vector(
        expr(f"array({', '.join(f'double({feature})' for feature in features)})")
    )
    examples_df = checkpoint_to_shared_storage(
        df.selectExpr("*", f"double({label}) AS label")
    ).withColumn("features", feature_vector)
    labelled_df = examples_df.filter("label IS NOT NULL")
    folds = SubjectShares.of(labelled_df, num_folds)

    def predict_fold(fold: int) -> DataFrame:
        test_df = examples_df.filter(f"{folds.number} = {fold}")
        return learner(labelled_df.filter(f"{folds.number} != {fold}"), test_df)

    if len(folds) > 1:
        prediction_dfs = map_concurrently(
            df.sparkSession, predict_fold, range(len(folds))
        )
    else:
        # At most one subject has labels, so only the other subjects can get predictions.
        no_training_data = folds.is_last if folds else "true"
        prediction_dfs = [
            examples_df.filter(no_training_data).selectExpr(
                "*", "double(NULL) AS prediction"
            )
        ]
        prediction_dfs += (
            [learner(labelled_df, examples_df.filter(f"NOT {no_training_data}"))]
            if folds
            else []
        )
    return union_by_name(prediction_dfs).drop("features", "label")
