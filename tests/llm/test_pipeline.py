"""The corpus pipeline: every stage keeps clean rows and the columns, and takes odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_documents_with_odd_rows(spark, sf_small, tmp_path):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    odd = docs.limit(3).union(docs.limit(1).withColumn("text", F.lit(None).cast("string"))).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    table = docs.union(odd).withColumn("digest", F.lit("own"))
    before = table.count()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        path = str(tmp_path / str(number))
        stage(spark, table, sf_small).write.parquet(path)
        after = spark.read.parquet(path)
        last = number == len(corpus_pipeline.STAGES) - 1
        assert last or after.columns == table.columns, name
        assert (after.count() == before) if last else (0.5 * before < after.count() <= before), name
        table, before = after, after.count()
    assert table.where("not round_trip").isEmpty()
    assert table.groupBy("doc_id").count().where("count > 1").isEmpty()
