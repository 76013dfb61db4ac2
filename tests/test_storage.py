"""Work folders live under the session's checkpoint folder and never repeat."""

from __future__ import annotations

from logtally.sources.storage import checkpoint_root, new_work_dir


def test_work_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = new_work_dir(spark, "report"), new_work_dir(spark, "report")
    assert first != second
    assert first.startswith(root + "/logtally/report-") and second.startswith(root + "/logtally/report-")


def test_checkpointing_works_with_the_session_folder(spark):
    checkpoint_root(spark)
    df = spark.range(10).checkpoint()
    assert df.count() == 10
