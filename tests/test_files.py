"""Jobs that read folders of files: text, typed records and recordings.  All contents are made up for the tests."""

import json
import os
import re

import pytest
from strata.plans import file_jobs
from strata.sources.sinks import read_records, write_records

ENDINGS = ["\n", "\r", "\r\n", "\n\n", "\r\r\n", "\r\n\r"]
TEXTS = {
    "plain.txt": "one two\nthree\n", "deep/er/no+ end.txt": "é a\r\nb\n\nc", "mac.txt": "x\ry\r\rz\r", "empty.txt": "",
    "one.txt": "\r\n", "tabs%20.txt": "a\tb\x0cc\x85d e\n \n",
    "long.txt": "".join(f"line {i} é" * (i % 5) + ENDINGS[i % len(ENDINGS)] for i in range(400)),
}


@pytest.fixture
def folder(tmp_path):
    for name, text in TEXTS.items():
        path = tmp_path / "texts" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path / "texts")


def expected_lines():
    rows = []
    for name, text in TEXTS.items():
        start = 0
        for end in re.finditer("\r\n|\r|\n|$(?!\n)", text):
            if end[0] or start < len(text):
                rows.append((name, len(text[:start].encode()), text[start : end.start()]))
            start = end.end()
    return sorted(rows)


@pytest.mark.parametrize("split_bytes", ["128m", "300"])
def test_lines_and_offsets_do_not_depend_on_splits(spark, folder, split_bytes):
    changed = {"spark.sql.files.maxPartitionBytes": split_bytes, "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        got = sorted(map(tuple, file_jobs.read_text_files_job(spark, folder).collect()))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == expected_lines()


def test_record_files_merge_in_file_order(spark, workdir):
    folder = f"{workdir}/records"
    os.mkdir(folder)
    files = {"part-0": [("a", 1), ("b", 2), ("b", 3)], "part-1": [("a", 9), ("A", 4)], "_part-2": [("a", -1)]}
    for name, rows in files.items():
        write_records(spark.createDataFrame(rows, "term string, cnt long").coalesce(1), f"{workdir}/{name}")
        written = next(f for f in os.listdir(f"{workdir}/{name}") if f.endswith(".parquet") and not f.startswith("."))
        os.link(f"{workdir}/{name}/{written}", f"{folder}/{name}.parquet")
    merged = file_jobs.merge_record_files_job(spark, folder).collect()
    assert sorted(map(tuple, merged)) == [("A", 4, 1), ("a", 9, 2), ("b", 3, 2)]
    assert sorted(r.term for r in read_records(spark, folder, ["term"]).collect()) == ["A", "a", "a", "b", "b"]
    assert sorted(r.cnt for r in read_records(spark, folder, ["cnt"]).collect()) == [1, 2, 3, 4, 9]
    assert sorted(map(tuple, read_records(spark, folder, limit=2).collect())) == [("a", 1), ("b", 2)]
    assert read_records(spark, f"{folder}/part-1.parquet").count() == 2


def write_recording(root, name, columns, rows):
    os.makedirs(f"{root}/{name}/processed")
    with open(f"{root}/{name}/processed/data.csv", "w") as f:
        f.write("\n".join([",".join(columns), *(",".join(str(r[c]) for c in columns) for r in rows)]) + "\n")
