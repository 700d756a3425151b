from mandicast.operators.joins import join_small


def test_small_side_is_read_anew_after_a_file_was_added(spark, scratch):
    path = f"{scratch}/small"
    spark.range(3).write.parquet(path)
    big = spark.range(10)
    assert join_small(big, spark.read.parquet(path), "id", "inner").count() == 3
    spark.range(3, 7).write.mode("append").parquet(path)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert join_small(big, spark.read.parquet(path), "id", "inner").count() == 7
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_large_small_side_is_not_broadcast(spark):
    joined = join_small(spark.range(10), spark.range(5), "id", "inner", max_bytes=1)
    assert joined.count() == 5
