"""Tests that jobs produce the same result when tasks fail partway and Spark retries them."""

from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import functions as F

from corpusmill.operators.batching import number_rows_by_key
from corpusmill.plans.datasets import tokenize_splits
from corpusmill.plans.prepare import prepare
from corpusmill.settings import OutputPaths, RawDataSettings, Settings
from corpusmill.sources.object_store import ObjectStore
from corpusmill.sources.tables import read_deduplicated, read_table
from tests.support import tuples


def with_first_attempt_failure(df):
    """Wrap a DataFrame so that each task's first attempt fails after emitting some rows."""

    def fail_first_attempt(batches):
        for batch in batches:
            midpoint = batch.num_rows // 2
            yield batch.slice(0, midpoint)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("The executor was lost.")
            yield batch.slice(midpoint)

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_retries_do_not_drop_or_duplicate_rows_in_splits(spark, awkward_dir, folder):
    def collect_splits(corpus_df):
        settings = Settings(
            RawDataSettings(awkward_dir, drop_repeats=False), OutputPaths(folder)
        )
        return [tuples(split_df) for split_df in prepare(corpus_df, settings)]

    texts_df = read_table(spark, awkward_dir, "raw_texts")
    assert collect_splits(with_first_attempt_failure(texts_df)) == collect_splits(
        texts_df
    )


def test_retries_preserve_batch_content_and_order(spark, awkward_dir, folder):
    def collect_examples(df):
        return tuples(tokenize_splits(df, df, OutputPaths(folder), ["pair_id"]).rows())

    pairs_df = read_deduplicated(spark, awkward_dir, "text_pairs").drop("model_output")
    assert collect_examples(with_first_attempt_failure(pairs_df)) == collect_examples(
        pairs_df
    )


def test_retries_keep_row_numbers_contiguous(spark):
    numbered_df = number_rows_by_key(
        with_first_attempt_failure(spark.range(0, 9000, 3, numPartitions=4)), ["id"]
    )
    assert tuples(numbered_df) == [(3 * n, n) for n in range(3000)]


def test_retried_sync_reports_actions_against_initial_store_state(spark, folder):
    def make_objects_df(count):
        name_col = F.col("id").cast("string")
        columns = (F.lit("one"), name_col, name_col.cast("binary"))
        df = spark.range(count, numPartitions=2).select(*columns)
        return with_first_attempt_failure(
            df.toDF("bucket_name", "object_name", "payload")
        )

    store = ObjectStore(spark, folder)
    store.upload(make_objects_df(30))
    action_counts_df = store.sync(make_objects_df(50)).groupBy("action").count()
    assert tuples(action_counts_df) == [("added", 20), ("unchanged", 30)]
    file_contents = {
        path.name: path.read_text() for path in Path(folder, "one").iterdir()
    }
    assert file_contents == {str(n): str(n) for n in range(50)}
