"""Tests for settings files, intermediate storage and session helpers."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from corpusmill.session import get_parallelism, run_concurrently
from corpusmill.settings import Settings
from corpusmill.sources import files
from corpusmill.workspace import materialize, tidying_up, new_work_folder

SETTINGS_FILES = {
    "s.json": '{"raw_data": {"path": "in"}, "folders": {"root": "out", "vocabulary": "v"}}',
    "s.toml": 'raw_data.path = "in"\n[folders]\nroot = "out"\nvocabulary = "v"',
    "s.yaml": "raw_data: {path: in}\nfolders:\n  root: out\n  vocabulary: v",
}
REQUIRED_SETTINGS = {"raw_data": {"path": "in"}, "folders": {"root": "out"}}


@pytest.mark.parametrize("name", SETTINGS_FILES)
def test_settings_file_requires_only_paths(spark, tmp_path, name):
    (tmp_path / name).write_text(SETTINGS_FILES[name])
    settings = Settings.load(spark, str(tmp_path / name))
    assert (settings.folders.clean_data, settings.folders.vocabulary) == (
        "out/clean_data",
        "v",
    )
    assert settings.split.test_ratio == 0.2
    assert (settings.batching.batch_size, settings.batching.buffer_size) == (32, 64)
    assert (settings.tokenizer.input_length, settings.tokenizer.target_length) == (
        150,
        50,
    )


def test_settings_save_load_round_trip(spark, folder):
    settings = Settings.from_dict(
        {**REQUIRED_SETTINGS, "cleaning": {"keep_tags": ["NOUN"]}}
    )
    settings.save(spark, f"{folder}/settings.json")
    assert Settings.load(spark, f"{folder}/settings.json") == settings


def test_example_settings_files_are_valid(spark):
    example_paths = list(Path(__file__).parents[1].glob("examples/*.toml"))
    assert example_paths
    assert all(Settings.load(spark, str(path)) for path in example_paths)


@pytest.mark.parametrize(
    ("section", "values", "complaint"),
    [
        ("spilt", {}, "spilt"),
        ("split", {"test_share": 0.1}, "test_share"),
        ("split", {"test_ratio": 20}, "test_ratio"),
        ("cleaning", {"numbers": "drop"}, "drop"),
        ("tokenizer", {"vocab_size": 3}, "vocab_size"),
        ("batching", {"batch_size": 0}, "batch_size"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(section, values, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings.from_dict({**REQUIRED_SETTINGS, section: values})


def test_materialize_writes_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert paths and all(checkpoint_dir.removeprefix("file:") in path for path in paths)


def test_cleanup_deletes_only_tables_materialized_in_its_scope(spark):
    def files_exist(df):
        return [files.exists(spark, path) for path in df.inputFiles()]

    single_row_df = spark.range(1, numPartitions=1)
    outer_df = materialize(single_row_df)
    with tidying_up(spark):
        scoped_dfs = [
            materialize(single_row_df),
            *run_concurrently(spark, lambda: materialize(single_row_df)),
        ]
        assert list(map(files_exist, scoped_dfs)) == [[True], [True]]
    assert list(map(files_exist, scoped_dfs)) == [[False], [False]]
    assert files_exist(outer_df) == files_exist(materialize(single_row_df)) == [True]


def test_discard_skips_directories_not_named_by_library(spark, tmp_path):
    files.discard(spark, str(tmp_path))
    assert tmp_path.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_concurrent_actions_all_finish_even_if_one_fails(spark):
    completed_counts = []
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: completed_counts.append(spark.range(4).count()),
        )
    assert completed_counts == [4]


def test_parallelism_is_not_reduced_during_cluster_startup(spark):
    conf = spark.newSession().conf

    def get_parallelism_for(master: str, cores: int) -> int:
        spark_context = SimpleNamespace(master=master, defaultParallelism=cores)
        return get_parallelism(SimpleNamespace(conf=conf, sparkContext=spark_context))

    conf.unset("spark.sql.shuffle.partitions")
    assert [
        get_parallelism_for("local[2]", 2),
        get_parallelism_for("yarn", 2),
        get_parallelism_for("yarn", 4_000),
    ] == [2, 200, 4_000]
    conf.set("spark.sql.shuffle.partitions", "7")
    assert get_parallelism_for("yarn", 4_000) == 7
