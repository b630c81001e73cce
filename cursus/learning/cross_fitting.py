"""Out-of-fold predictions for every row, avoiding target leakage on labelled rows."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cursus.operators.projection import union_by_name
from cursus.runtime.parallel import run_concurrently
from cursus.runtime.scratch import materialize_with_metrics
from cursus.sources.tables import create_literal_table

DEFAULT_FOLDS = 3

# Adds prediction columns to a DataFrame.
Predictor = Callable[[DataFrame], DataFrame]


def cross_fit(
    df: DataFrame,
    train: Callable[[DataFrame], Predictor],
    *,
    target: str,
    group: str,
    predictions: str,
    folds: int = DEFAULT_FOLDS,
) -> DataFrame:
    """Score all rows, holding out each labelled row's ``group`` from the model that scores it.

    Groups are assigned to folds by hash, and each fold is scored by a model trained on the others.
    ``predictions`` is the schema of the columns a model adds; they are null for rows whose fold has
    no training data.
    """
    if folds < 2:
        raise ValueError(f"cross-fitting needs at least 2 folds, not {folds}")
    spark = df.sparkSession
    is_labelled = F.isnotnull(target)
    labelled_group = F.when(is_labelled, F.col(group))
    df, group_bounds = materialize_with_metrics(
        df, first=F.min(labelled_group), last=F.max(labelled_group)
    )
    # Force two groups into different folds so every fold has training data, even on a tiny table.
    fold = (
        F.when(labelled_group == group_bounds["first"], 0)
        .when(~is_labelled | (labelled_group == group_bounds["last"]), 1)
        .otherwise(F.pmod(F.xxhash64(group), folds))
    )

    def predict_fold(fold_id: int) -> DataFrame:
        held_out = df.filter(fold == fold_id)
        if group_bounds["first"] is None or (
            fold_id == 0 and group_bounds["first"] == group_bounds["last"]
        ):
            return held_out
        return train(df.filter(is_labelled & (fold != fold_id)))(held_out)

    results = run_concurrently(
        spark, *(partial(predict_fold, fold_id) for fold_id in range(folds))
    )
    return union_by_name([*results, create_literal_table(spark, [], predictions)])
