"""Work folders and the number of tasks that parse messages."""

import os

import pytest

from cdrflow.workspace import PARSE_TASKS_KEY, checkpoint_root, materialize, new_folder, spread, temporary_steps


def test_messages_are_parsed_in_the_number_of_tasks_that_the_session_sets(spark):
    few, many = spark.range(100).coalesce(1), spark.range(1000).repartition(70)
    assert [spread(df).rdd.getNumPartitions() for df in (few, many)] == [1, 70]
    spark.conf.set(PARSE_TASKS_KEY, "5")
    try:
        assert [spread(df).rdd.getNumPartitions() for df in (few, many)] == [5, 5]
    finally:
        spark.conf.unset(PARSE_TASKS_KEY)


def test_new_folders_are_unique_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_folder(spark, "x"), new_folder(spark, "x")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_materialize_returns_the_same_rows(spark):
    df = spark.range(50).selectExpr("id", "id * 2 AS twice")
    back = materialize(df, "test-materialize")
    assert sorted(back.collect()) == sorted(df.collect())
    assert "Scan parquet" in back._jdf.queryExecution().executedPlan().toString()


def test_steps_of_a_job_are_deleted_when_it_ends(spark):
    before = materialize(spark.range(3), "test-before")
    with temporary_steps(spark):
        step = materialize(before, "test-step")
        result = new_folder(spark, "test-result")
        step.write.parquet(result)
    with pytest.raises(ValueError), temporary_steps(spark):
        failed = materialize(before, "test-failed")
        raise ValueError
    after = materialize(before, "test-after")
    folders = [os.path.dirname(df.inputFiles()[0].removeprefix("file://")) for df in (before, after)]
    assert all(os.path.exists(folder) for folder in (*folders, result))
    left = os.listdir(os.path.dirname(result))
    assert not [name for name in left if name.startswith(("test-step", "test-failed"))]
    assert before.count() == after.count() == spark.read.parquet(result).count() == 3
