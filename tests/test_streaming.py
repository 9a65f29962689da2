"""Streaming jobs fed file by file, stopped and restarted, against the batch results."""

import os

import pytest

from strata.plans import change_jobs, stream_jobs, text_jobs


def stage(spark, tables_dir, name, folder, parts, order):
    """Copy a table into a folder as several files in arrival order, repeating the first part."""
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    path = os.path.join(folder, f"{name}.parquet")
    df.repartitionByRange(parts, *order).write.mode("overwrite").parquet(path)
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    return path, files


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("job,batch", [
    (stream_jobs.streaming_word_count, text_jobs.word_count_trim_job),
])
def test_line_streams_settle_to_batch(spark, sf001, workdir, job, batch):
    staged = os.path.join(workdir, "in")
    stage(spark, sf001, "corpus_lines", staged, 4, ["path", "offset"])
    # deliver the first file again, as a repeated delivery
    path = os.path.join(staged, "corpus_lines.parquet")
    first = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))[0]
    spark.read.parquet(os.path.join(path, first)).write.mode("append").parquet(path)
    out = os.path.join(workdir, "out")
    job(spark, staged, output=out, max_files_per_trigger=2)
    settled = job(spark, staged, output=out, max_files_per_trigger=2)
    assert rows(settled) == rows(batch(spark, sf001))


def test_change_stream_restarts_and_settles(spark, sf001, workdir):
    staged = os.path.join(workdir, "in")
    path, files = stage(spark, sf001, "count_updates", staged, 4, ["update_id"])
    hidden = os.path.join(workdir, "later")
    os.makedirs(hidden)
    for f in files[2:]:
        os.rename(os.path.join(path, f), os.path.join(hidden, f))
    out = os.path.join(workdir, "out")
    stream_jobs.streaming_update_counts(spark, staged, output=out, max_files_per_trigger=1)
    for f in files[2:]:
        os.rename(os.path.join(hidden, f), os.path.join(path, f))
    settled = stream_jobs.streaming_update_counts(spark, staged, output=out, max_files_per_trigger=1)
    assert rows(settled) == rows(change_jobs.update_counts(spark, sf001))
