from pyspark.sql import functions as F

from quarry.session import cache_scope, keep, materialize, new_output_dir, scratch_root


def test_outputs_go_under_the_shared_folder(spark):
    root = scratch_root(spark)
    out = new_output_dir(spark, "x")
    assert out.startswith(root + "/quarry/x-")
    assert new_output_dir(spark, "x") != out


def test_cache_scope_releases_what_it_kept(spark, scratch):
    df = spark.range(10).withColumn("y", F.col("id") * 2)
    with cache_scope():
        kept = keep(df)
        assert kept.is_cached
        result = materialize(kept.where("id > 4"), f"{scratch}/t")
    assert not kept.is_cached
    assert result.count() == 5
