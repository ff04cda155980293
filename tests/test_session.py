from posada.session import checkpoint_root, scratch_folder


def test_checkpoint_root_and_scratch_folders(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = scratch_folder(spark, "job"), scratch_folder(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/job-") and b.startswith(root.rstrip("/") + "/job-")
