"""Cohort files of several layouts merged by column name."""

import csv

from lifetable.sources.tables import PATIENTS_SCHEMA, merge_cohort_files, read_patients

NAMES = PATIENTS_SCHEMA.names
# Made-up subjects with text that CSV has to quote.
ROWS = {
    "s,1": [1.1, 0, 2.2, 1, 3.3, None, ' g1 - "G2"\r\nsecond line, ', 0.1, 0.2, 0.3, 0.1, 0.3],
    "s2": [0.1 + 0.2, 1, None, None, 1e-17, 0, None, None, None, None, None, None],
    " s3 ": [4.0, 1, 5.0, 0, 6.0, 1, "-", 0.5, 0.5, 0.0, 0.0, 0.0],
}


def write(path, columns, subjects, changes=None, end="\n"):
    path.parent.mkdir(exist_ok=True, parents=True)
    with open(path, "w", newline="") as f:
        out = csv.writer(f, lineterminator=end)
        out.writerow(columns)
        for s in subjects:
            row = {"SAMPLE_ID": s, **dict(zip(NAMES[1:], ROWS[s])), **(changes or {})}
            out.writerow(["" if row[c] is None else repr(row[c]) if isinstance(row[c], float) else row[c] for c in columns])


def test_layouts_merge_and_bad_files_are_reported(spark, tmp_path):
    write(tmp_path / "in/a.csv", NAMES, ["s,1", "s2"])
    write(tmp_path / "in/b.csv", NAMES[::-1], [" s3 ", "s,1"])
    write(tmp_path / "in/c.csv", NAMES[:8], [" s3 ", "s2"])
    write(tmp_path / "in/bad.csv", [c for c in NAMES if c != "OS"], ["s2"])
    (tmp_path / "in/empty.csv").write_text("")
    expected = {s: (s, *v) for s, v in ROWS.items()}
    for paths in (["in"], ["in/c.csv", "in/bad.csv", "in/b.csv", "in/a.csv", "in/a.csv"]):
        merged, rejected = merge_cohort_files(spark, *[f"{tmp_path}/{p}" for p in paths])
        assert {r["SAMPLE_ID"]: tuple(r) for r in merged.collect()} == expected and merged.count() == 3
        assert [(r["file"].split("/")[-1], r["missing"]) for r in rejected.collect()] == [("bad.csv", ["OS"])]


def test_missing_values_become_null(spark, tmp_path):
    write(tmp_path / "in/a.csv", NAMES, ["s2"], {"OSTime": "NaN", "grade": "", "solid_per": "NaN"})
    (row,) = merge_cohort_files(spark, f"{tmp_path}/in")[0].collect()
    assert (row["OSTime"], row["grade"], row["solid_per"]) == (None, None, None)
    merged, rejected = merge_cohort_files(spark, f"{tmp_path}/in", f"{tmp_path}/in")
    assert merged.count() == 1 and rejected.count() == 0


def test_cells_with_line_breaks_are_read(spark, tmp_path):
    write(tmp_path / "in/a.csv", NAMES, list(ROWS))
    assert {r["grade"] for r in read_patients(spark, f"{tmp_path}/in", fmt="csv").collect()} == {v[6] for v in ROWS.values()}
    write(tmp_path / "other/a.csv", NAMES, list(ROWS), end="\r\n")
    assert {r["grade"] for r in read_patients(spark, f"{tmp_path}/other", fmt="csv").collect()} == {v[6] and v[6].replace("\r", "") for v in ROWS.values()}
