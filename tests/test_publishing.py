"""Writers that stop half way leave the old state or the new one."""

import datetime as dt

import pytest

from lifetable.operators import followups
from lifetable.plans import cohort_data
from lifetable.sources import publishing
from lifetable.sources.tables import FOLLOWUPS_SCHEMA, PATIENTS_SCHEMA


class Stopped(Exception):
    pass


def stop(*args, **kwargs):
    raise Stopped


def cohort(spark, n):
    return spark.createDataFrame([(f"s{i}", float(i), i % 2) for i in range(n)], "SAMPLE_ID string, time double, event int")


def test_a_manifest_is_made_after_a_stop_and_then_reused(spark, tmp_path, monkeypatch):
    target = tmp_path / "manifest"
    (target / "_temporary" / "0").mkdir(parents=True)  # what a stopped Spark job leaves
    with monkeypatch.context() as m:
        m.setattr(publishing, "_path", stop)
        with pytest.raises(Stopped):
            cohort_data.make_fold_manifest_at(spark, cohort(spark, 10), str(target))
    first, missing = cohort_data.make_fold_manifest_at(spark, cohort(spark, 10), str(target), seed=1)
    assert missing is None and first.count() == 20
    again, missing = cohort_data.make_fold_manifest_at(spark, cohort(spark, 13), str(target), seed=2)
    assert missing == 3 and sorted(again.collect()) == sorted(first.collect())


def test_a_manifest_written_by_spark_itself_is_reused(spark, tmp_path):
    rows = spark.createDataFrame([(0, "val", "s1"), (1, "train", "s1")], "fold int, role string, SAMPLE_ID string")
    rows.write.partitionBy("fold").parquet(f"{tmp_path}/m")
    found, missing = cohort_data.make_fold_manifest_at(spark, cohort(spark, 3), f"{tmp_path}/m")
    assert missing == 2 and found.count() == 2


def test_fold_files_appear_all_at_once(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(0, "train", "a"), (1, "val", "a")], "fold int, role string, SAMPLE_ID string")
    with monkeypatch.context() as m:
        m.setattr(publishing, "exists", lambda spark, path: stop() if any(tmp_path.glob("folds/_writing-*")) else False)
        with pytest.raises(Stopped):
            cohort_data.write_fold_manifest_to(spark, rows, f"{tmp_path}/folds")
    layout, reused = cohort_data.write_fold_manifest_to(spark, rows, f"{tmp_path}/folds")
    assert not reused and layout.count() == 2
    again, reused = cohort_data.write_fold_manifest_to(spark, rows, f"{tmp_path}/folds")
    assert reused and sorted(map(str, again.collect())) == sorted(map(str, layout.collect()))


def test_a_merge_that_stops_leaves_the_last_table(spark, tmp_path, monkeypatch):
    patients = spark.createDataFrame([("s1", *[None] * 12)], PATIENTS_SCHEMA)

    def feed(day, time):
        when = dt.datetime(2020, 1, day)
        return spark.createDataFrame([("s1", "OS", time, 1, when, when, "registry", None)], FOLLOWUPS_SCHEMA)

    target = str(tmp_path / "cohort")
    followups.refresh_table(spark, patients, feed(1, 5.0), target)
    with monkeypatch.context() as m:
        m.setattr(publishing, "replace_file", stop)
        with pytest.raises(Stopped):
            followups.refresh_table(spark, patients, feed(2, 6.0), target)
    assert followups.current_table(spark, target).first()["OSTime"] == 5.0
    assert followups.refresh_table(spark, patients, feed(3, 7.0), target).first()["OSTime"] == 7.0
    assert followups.current_table(spark, target, "records").first()["time_months"] == 7.0


def test_text_files_are_replaced(spark, tmp_path):
    for text in ("one", "two"):
        publishing.write_text(spark, text, f"{tmp_path}/name")
        assert (tmp_path / "name").read_text() == text
    assert [p.name for p in tmp_path.iterdir() if not p.name.startswith((".", "_"))] == ["name"]
