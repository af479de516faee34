"""Writing tables: those partitioned by a column, and those with windows of rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickframe.sources.tables import unsorted_partitions, write_table


def test_partitioned_writes_do_not_sort_all_rows(spark):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.sql("CREATE TABLE written_by_split (id LONG, split STRING) USING parquet PARTITIONED BY (split)")
    try:
        with unsorted_partitions(spark):
            plan = spark.sql("EXPLAIN INSERT INTO written_by_split SELECT id, string(id % 3) FROM range(9)").first()[0]
    finally:
        spark.sql("DROP TABLE written_by_split")
    assert "Insert" in plan and "Sort" not in plan
    assert spark.conf.get(setting) == before


def test_more_partition_values_than_open_files(spark, tmp_path):
    rows = spark.range(0, 1000, 1, 2).withColumn("part", F.col("id") % 11)
    write_table(rows, str(tmp_path / "table"), ["part"])
    found = spark.read.parquet(str(tmp_path / "table"))
    assert sorted((r.id, r.part) for r in found.collect()) == [(i, i % 11) for i in range(1000)]


def test_windows_take_little_more_room_than_their_rows(spark, tmp_path):
    rows = spark.range(5000).select("id", F.array(*[F.rand(seed).cast("float") for seed in range(10)]).alias("row")).coalesce(1)
    past = Window.partitionBy(F.lit(1)).orderBy("id").rowsBetween(-29, 0)
    windows = rows.select("id", F.collect_list("row").over(past).alias("x"))
    write_table(windows, str(tmp_path / "table"))
    assert sum(f.stat().st_size for f in (tmp_path / "table").glob("*.parquet")) < 2 * 5000 * 10 * 4
    assert spark.read.parquet(str(tmp_path / "table")).exceptAll(windows).isEmpty()
