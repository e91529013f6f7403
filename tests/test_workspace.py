from daily_rollup.workspace import fresh_dir, fresh_table_name, shared_root


def test_fresh_folders_live_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b
    assert a.startswith(f"{root}/daily_rollup/job-") and b.startswith(f"{root}/daily_rollup/job-")
    expected = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == expected.rstrip("/")


def test_fresh_table_names_are_distinct_identifiers():
    names = {fresh_table_name("averages") for _ in range(50)}
    assert len(names) == 50
    assert all(n.replace("_", "").isalnum() for n in names)
