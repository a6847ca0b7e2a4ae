"""Written intermediate tables read back with their schema, empty or not."""

from __future__ import annotations

from tessera.context import write_and_reload


def test_empty_partitioned_table_reads_back(spark, scratch):
    empty = spark.createDataFrame([], "collection string, key string, n long")
    back = write_and_reload(empty, f"{scratch}/empty", partition_by=["collection"])
    assert back.columns == ["collection", "key", "n"]
    assert back.count() == 0


def test_partitioned_table_keeps_column_order(spark, scratch):
    df = spark.createDataFrame([("v", "k1", 1), ("e", "k2", 2)], "collection string, key string, n long")
    back = write_and_reload(df, f"{scratch}/full", partition_by=["collection"])
    assert back.columns == df.columns
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_size_limit_reads_the_session_setting(spark):
    from tessera.context import size_limit

    assert size_limit(spark, "testLimitUnset", 7) == 7
    spark.conf.set("spark.tessera.testLimitSet", "3")
    try:
        assert size_limit(spark, "testLimitSet", 7) == 3
    finally:
        spark.conf.unset("spark.tessera.testLimitSet")


def test_dictionary_limit_setting_switches_to_the_join(spark, data_root):
    import os
    from collections import Counter

    from tessera.plans import taxonomy_jobs

    tables = os.path.join(data_root, "sf0.001")
    cols = ["segment", "lang", "translation", "batch"]
    broadcast = taxonomy_jobs.build_segment_dictionary(spark, tables)
    spark.conf.set("spark.tessera.broadcastDictionaryRows", "0")
    try:
        joined = taxonomy_jobs.build_segment_dictionary(spark, tables)
    finally:
        spark.conf.unset("spark.tessera.broadcastDictionaryRows")
    assert Counter(tuple(r) for r in joined.select(*cols).collect()) == Counter(
        tuple(r) for r in broadcast.select(*cols).collect()
    )
