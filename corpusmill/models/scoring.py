"""Accuracy metrics for model predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(df: DataFrame, label_col: str, prediction_col: str, by: str) -> DataFrame:
    """Return ``n_rows`` and ``accuracy`` per ``by`` group, plus an overall row marked ``is_total``.

    Rows with a null label are excluded.
    """
    is_correct = F.col(label_col).eqNullSafe(F.col(prediction_col)).cast("int")
    return (
        df.filter(F.col(label_col).isNotNull())
        .select(by, is_correct.alias("_is_right"))
        .rollup(by)
        .agg(
            (F.grouping(by) == 1).alias("is_total"),
            F.count("*").alias("n_rows"),
            F.avg("_is_right").alias("accuracy"),
        )
    )
