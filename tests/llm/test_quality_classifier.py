import os
import zlib

import numpy as np
import pyarrow as pa

from lifetable.llm import quality_classifier as q


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scores = q.quality_scores(docs, labels).cache()
    assert scores.count() == docs.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in scores.limit(500).collect())
    held = scores.filter("held_out").join(labels, "doc_id").select("score", "predicted", "quality").toPandas()
    good, bad = held.score[held.quality == 1].to_numpy(), held.score[held.quality == 0].to_numpy()
    print((held.predicted == held.quality).mean(), (good[:, None] > bad).mean(), (good < 0.5).mean(), (bad >= 0.5).mean())
    assert (held.predicted == held.quality).mean() > 0.97
    assert (good[:, None] > bad).mean() > 0.98


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (3, "x " * 100_000), (3, "Y!! " * 50)], "doc_id long, text string")
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert {r.score for r in q.quality_scores(docs, none).collect()} == {0.5}
    good = spark.createDataFrame([(3, 1), (3, 1), (2, 1)], "doc_id long, quality int")
    assert {r.predicted for r in q.quality_scores(docs, good).collect()} == {1}
    both = spark.createDataFrame([(k, k % 2) for k in range(5)], "doc_id long, quality int")
    assert q.quality_scores(docs, both).count() == 5
    assert q.quality_scores(docs.limit(0), both).count() == 0


def test_isotonic_is_the_weighted_running_fit():
    assert np.allclose(q.isotonic(np.array([1, 3, 2, 2, 5]), np.array([1, 1, 1, 2, 1])), [1, 2.25, 2.25, 2.25, 5])


def test_statistics_do_not_depend_on_neighbouring_texts():
    texts = ["One two two.", None, "ABC!! $x\nline", "", "é" * 10]
    together = q.text_statistics(pa.array(texts))
    assert np.allclose(together, np.vstack([q.text_statistics(pa.array([t], pa.string())) for t in texts]))
    assert together[0][10] == 0 and q.text_statistics(pa.array(["a a a b"]))[0][10] == 0.5
