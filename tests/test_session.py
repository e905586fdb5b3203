from flowtriage.session import checkpoint_root, run_folder


def test_work_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
