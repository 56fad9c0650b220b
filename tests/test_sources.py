import pytest
from pyspark.sql import functions as F

from lifetable.operators.splits import manifest_long
from lifetable.plans import cohort_data
from lifetable.sources.tables import SchemaMismatch, conform, read_fold_files, read_patients, PATIENTS_SCHEMA, table_path


def test_patients_csv_round_trip(spark, sf001, tmp_path):
    parquet = read_patients(spark, table_path(sf001, "patients"))
    out = str(tmp_path / "patients_csv")
    parquet.write.option("header", True).csv(out)
    back = read_patients(spark, out, fmt="csv")
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(parquet.collect(), key=key) == sorted(back.collect(), key=key)


def test_missing_or_mistyped_column_fails(spark):
    df = spark.createDataFrame([("a", "x")], "SAMPLE_ID string, OSTime string")
    with pytest.raises(SchemaMismatch):
        conform(df, PATIENTS_SCHEMA, "patients")


def test_nan_becomes_null(spark, tmp_path):
    rows = [("s1", float("nan"), 1, 5.0, 1, 2.0, 0, "G1", 0.1, 0.2, float("nan"), 0.0, 0.3)]
    path = str(tmp_path / "p")
    spark.createDataFrame(rows, PATIENTS_SCHEMA).write.parquet(path)
    r = read_patients(spark, path).first()
    assert r["DSSTime"] is None and r["papillary_per"] is None and r["OSTime"] == 5.0


def test_fold_files_round_trip(spark, sf001, tmp_path):
    folder = str(tmp_path / "folds")
    cohort_data.write_fold_manifest(spark, sf001, folder)
    back = manifest_long(read_fold_files(spark, folder)).collect()
    expected = cohort_data.fold_manifest_load(spark, sf001).collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, expected))


def test_fold_files_by_name(spark, tmp_path):
    for f, rows in ((0, [("a", "b"), ("c", None)]), (1, [("b", "a"), (None, "c")])):
        spark.createDataFrame(rows, "train string, val string").coalesce(1).write.option("header", True).csv(str(tmp_path / f"d{f}"))
        part = next((tmp_path / f"d{f}").glob("*.csv"))
        part.rename(tmp_path / f"splits_{f}.csv")
    got = manifest_long(read_fold_files(spark, str(tmp_path / "splits_*.csv"))).orderBy("fold", "role", "SAMPLE_ID").collect()
    assert [tuple(r) for r in got] == [(0, "train", "a"), (0, "train", "c"), (0, "val", "b"), (1, "train", "b"), (1, "val", "a"), (1, "val", "c")]
