"""Label encoders that are fitted on the training set and applied to any DataFrame."""

from functools import cached_property
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators.lookup import Lookup
from corpusmill.operators.ordering import add_row_number
from corpusmill.sources.stored_table import StoredTable
from corpusmill.workspace import collect_if_small, materialize, to_single_partition_df

UNSEEN_LABEL_ID = -1


def build_label_index(train_df: DataFrame, label_col: str) -> DataFrame:
    """Return distinct non-null labels as ``(label, label_id)``, indexed from 0 in ascending order."""
    labels_df = train_df.select(F.col(label_col).alias("label")).dropna().distinct()
    collected = collect_if_small(labels_df)
    if collected is None:
        indexed_df = add_row_number(labels_df, ["label"], "label_id")
        return materialize(
            indexed_df.withColumn("label_id", F.col("label_id").cast("int")), "labels"
        )
    ids = pa.array(range(collected.num_rows), pa.int32())
    return to_single_partition_df(
        train_df.sparkSession, collected.sort_by("label").append_column("label_id", ids)
    )


class _BaseLabelEncoder:
    """Base encoder whose only state is ``classes``, a label index from ``build_label_index``."""

    def __init__(self, classes_df: DataFrame) -> None:
        self.classes = classes_df
        self._ids = Lookup(classes_df, ["label"], "label_id")

    @classmethod
    def fit(cls, train_df: DataFrame, label_col: str) -> Self:
        """Fit an encoder on the labels in the training set."""
        return cls(build_label_index(train_df, label_col))

    def save(self, path: str) -> None:
        """Save the label index, overwriting any existing one at ``path``."""
        StoredTable(self.classes.sparkSession, path).replace(self.classes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder that was saved on its own or as part of a cleaner."""
        return cls(StoredTable(spark, path).read())

    @cached_property
    def n_classes(self) -> int:
        """The number of classes in the training set."""
        return self._ids.count()


class LabelEncoder(_BaseLabelEncoder):
    """Encodes labels as integer IDs and decodes IDs back to labels."""

    def encode(
        self, df: DataFrame, label_col: str, output_col: str = "label_id"
    ) -> DataFrame:
        """Add each label's ID. Unseen labels map to ``UNSEEN_LABEL_ID`` and nulls stay null."""
        with_id_df = self._ids.attach(df, [label_col], "_id")
        label_id = F.when(
            F.col(label_col).isNotNull(), F.coalesce("_id", F.lit(UNSEEN_LABEL_ID))
        )
        return with_id_df.withColumn(output_col, label_id).drop("_id")

    def decode(self, df: DataFrame, label_id_col: str, output_col: str) -> DataFrame:
        """Add the label for each ID, or null if the ID is not in the index."""
        return Lookup(self.classes, ["label_id"], "label").attach(
            df, [label_id_col], output_col
        )


class OneHotEncoder(_BaseLabelEncoder):
    """Encodes labels as one-hot arrays with one element per class, indexed by ``label_id``."""

    def encode(
        self, df: DataFrame, label_col: str, output_col: str = "one_hot"
    ) -> DataFrame:
        """Add an array with 1 at the label's index. A null or unseen label gives all zeros."""

        def zeros(length: Column | int) -> Column:
            return F.array_repeat(F.lit(0), length)

        index = F.col("_slot")
        one_hot = F.concat(
            zeros(index), F.array(F.lit(1)), zeros(self.n_classes - 1 - index)
        )
        indexed_df = self._ids.attach(df, [label_col], "_slot")
        return indexed_df.withColumn(
            output_col, F.coalesce(one_hot, zeros(self.n_classes))
        ).drop("_slot")
