"""Quality scores: held-out accuracy, calibration and odd rows."""

import numpy as np

from tickframe.llm import quality
from tickframe.llm.shared import documents


def test_held_out_accuracy(spark, sf_mid):
    scored = quality.quality_scores(spark, sf_mid)
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    right = np.mean([r.predicted == r.quality for r in rows])
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    ranked = np.mean([g > b for g in good for b in bad])
    assert right > 0.95 and ranked > 0.97, (right, ranked)
    assert scored.count() == documents(spark, sf_mid).count()


def test_odd_rows_and_filter(spark, docs):
    # Plain sentences are good and shouting is bad, made up for the test.
    rows = [(i, f"The quiet river runs past house {i} and on to the sea.") for i in range(60)] + [(100 + i, f"BUY!! NOW!! {i} $$$ ### !!!") for i in range(60)]
    odd = [(500, None), (501, ""), (502, "x" * 200_000), (None, "A plain line."), (0, rows[0][1])]
    table = docs(rows + odd).selectExpr("*", "'own' as score", "1 as stats")
    labels = spark.createDataFrame([(i, int(i < 100), 0) for i, _ in rows] + [(0, 1, 0), (3, None, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    kept = quality.keep_good(table, labels)
    assert kept.columns == table.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {i for i in ids if i is not None and i < 500} == set(range(60)) and ids.count(0) == 2
    assert quality.keep_good(docs([]), labels).collect() == []
    assert quality.keep_good(docs(rows[:3]), labels.limit(0)).count() in (0, 3)


def test_isotonic():
    assert quality.isotonic(np.array([1.0, 0, 2, 1]), np.array([1.0, 1, 2, 2])).tolist() == [0.5, 0.5, 0.75, 0.75]
