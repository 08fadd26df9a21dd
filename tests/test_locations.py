"""Where tasks look for the files that Spark names; no network is needed."""

import pytest

from lakeshape.session import file_store, task_location, task_uri


@pytest.mark.parametrize("uri, endpoint, region, want", [
    ("s3a://lake/a b/x", None, None, "s3://lake/a b/x"),
    ("s3n://lake/x", None, "eu-west-1", "s3://lake/x?region=eu-west-1"),
    ("s3a://lake/x", "http://store.example:9000", None, "s3://lake/x?endpoint_override=store.example%3A9000&scheme=http"),
    ("s3a://lake/x", "store.example", "r1", "s3://lake/x?endpoint_override=store.example&region=r1"),
    ("hdfs://names:8020/x", "store.example", None, "hdfs://names:8020/x"),
    ("gs://lake/x", None, None, "gs://lake/x"),
    ("file:/tmp/x", None, None, "file:/tmp/x"),
])
def test_schemes(uri, endpoint, region, want):
    assert task_uri(uri, endpoint, region) == want


def test_an_object_store_is_recognized():
    store, path = file_store(task_uri("s3a://lake/token-store", "http://store.example:9000", "eu-west-1"))
    assert (store.type_name, store.region, path) == ("s3", "eu-west-1", "lake/token-store")


def test_a_path_without_a_scheme_lies_on_the_default_file_system(spark, tmp_dir):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert task_location(spark, tmp_dir) == f"file:{tmp_dir}"
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.home.link./data", f"file://{tmp_dir}")
    conf.set("fs.defaultFS", "viewfs://home/")
    try:
        assert task_location(spark, "/data/x") == "viewfs://home/data/x"
        assert task_location(spark, f"file:{tmp_dir}/x") == f"file:{tmp_dir}/x"
    finally:
        conf.set("fs.defaultFS", before)
