"""Frame and data checks of inertial recordings over ``imu_samples`` and the list
files ``recording_lists(list_name, line_no, line)``.

The checker resolves the list files to recordings, computes per recording its
sampling health, gravity tilt, vertical position axis, attitude drift and
residual rotation, and gives each recording the first verdict rule that holds.
"""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import sensors
from strata.operators.ordered import with_positions
from strata.session import materialize, read_table, scratch_path
from strata.sources.recordings import recording_files
from strata.sources.sinks import write_records

PARAMETERS = {"tilt_ok": 5.0, "drift_warn": 15.0, "yaw_floor": 25.0}


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "imu_samples")


def lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "recording_lists")


def recording_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (list, recording) named by the list files, with load status and size."""
    return sensors.recording_inventory(lists(spark, tables_dir), samples(spark, tables_dir))


RECORDING_INVENTORY_SQL = r"""WITH named AS (
  SELECT DISTINCT list_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS sequence
  FROM recording_lists WHERE NOT starts_with(line, '#')
),
stats AS (
  SELECT sequence, count(*) AS n,
         count(gyro_x) > 0 AND count(gyro_y) > 0 AND count(gyro_z) > 0 AND count(acce_x) > 0
         AND count(acce_y) > 0 AND count(acce_z) > 0 AND count(pos_x) > 0 AND count(pos_y) > 0
         AND count(pos_z) > 0 AND count(ori_w) > 0 AND count(ori_x) > 0 AND count(ori_y) > 0
         AND count(ori_z) > 0 AND count(rv_w) > 0 AND count(rv_x) > 0 AND count(rv_y) > 0
         AND count(rv_z) > 0 AS complete
  FROM imu_samples GROUP BY sequence
)
SELECT list_name, named.sequence,
       CASE WHEN n IS NULL THEN 'missing' WHEN NOT complete THEN 'missing_columns' ELSE 'ok' END AS status,
       coalesce(n, 0)::BIGINT AS n_samples
FROM named LEFT JOIN stats USING (sequence) WHERE named.sequence <> ''"""


def checked_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of listed recordings that load (status ok)."""
    ok = recording_inventory(spark, tables_dir).where(F.col("status") == "ok").select("sequence").distinct()
    return samples(spark, tables_dir).join(ok, "sequence", "left_semi")


def imu_global_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gyro and acceleration of every sample rotated into the ground-truth frame."""
    return sensors.global_frame(samples(spark, tables_dir))


def imu_sampling_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, duration, rate, broken cells and non-increasing times per recording."""
    s = samples(spark, tables_dir)
    return sensors.sampling_health(s, sensors.global_frame(s))


def imu_gravity_tilt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean acceleration direction in the ground-truth frame and its angle to +Z."""
    return sensors.gravity_tilt(sensors.global_frame(samples(spark, tables_dir)))


def imu_vertical_axis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position ranges and the vertical axis of every recording."""
    return sensors.vertical_axis(samples(spark, tables_dir))


IMU_VERTICAL_AXIS_SQL = """WITH r AS (
  SELECT sequence, max(pos_x) - min(pos_x) AS range_x, max(pos_y) - min(pos_y) AS range_y,
         max(pos_z) - min(pos_z) AS range_z
  FROM imu_samples GROUP BY sequence
)
SELECT *, CASE WHEN isnan(range_x) THEN 'x' WHEN isnan(range_y) THEN 'y' WHEN isnan(range_z) THEN 'z'
               WHEN range_x <= range_y AND range_x <= range_z THEN 'x'
               WHEN range_y <= range_z THEN 'y' ELSE 'z' END AS vertical
FROM r"""


def imu_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of the attitude drift angle per recording."""
    return sensors.drift(samples(spark, tables_dir))


def imu_drift_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift percentiles from a bounded-memory sketch, for very long recordings."""
    return sensors.drift_approx(samples(spark, tables_dir))


def imu_residual_rotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Angle, tilt and yaw of the rotation best mapping measured onto derived acceleration."""
    s = samples(spark, tables_dir)
    return sensors.residual_rotation(s, sensors.global_frame(s)).select("sequence", "angle_deg", "tilt_deg", "yaw_deg")


def metrics(s: DataFrame) -> DataFrame:
    """Every per-recording metric the verdict needs, one row per recording.

    The rotated features feed three metrics, so they are written once under the
    session's checkpoint folder and read back instead of being recomputed.
    """
    features = materialize(sensors.global_frame(s), os.path.join(scratch_path(s.sparkSession, "frame-check"), "features"))
    health = sensors.sampling_health(s, features)
    tilt = sensors.gravity_tilt(features).select("sequence", "tilt_deg")
    vertical = sensors.vertical_axis(s).select("sequence", "vertical")
    drift = sensors.drift(s)
    rotation = sensors.residual_rotation(s, features).select("sequence", F.col("yaw_deg"))
    return (
        health.join(tilt, "sequence").join(vertical, "sequence").join(drift, "sequence").join(rotation, "sequence")
    )


def verdicts(s: DataFrame) -> DataFrame:
    """The verdict and deciding metrics of every recording of a table of samples."""
    return metrics(s).select(
        "sequence",
        sensors.verdict(**PARAMETERS).alias("verdict"),
        "tilt_deg",
        "drift_p50_deg",
        "drift_p90_deg",
        "yaw_deg",
    )


def frame_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict and deciding metrics of every listed recording that loads."""
    return verdicts(checked_samples(spark, tables_dir))


def failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed recordings that fail to load: ``(list_name, sequence, status)``."""
    return recording_inventory(spark, tables_dir).where(F.col("status") != "ok").select(
        "list_name", "sequence", "status"
    )


def report_rows(results: DataFrame, failed: DataFrame) -> DataFrame:
    """The report flattened to ``(section, name, value)``."""
    spark = results.sparkSession
    params = spark.createDataFrame([(k, str(v)) for k, v in PARAMETERS.items()], "name string, value string")
    return (
        results.select(F.lit("result").alias("section"), F.col("sequence").alias("name"), F.col("verdict").alias("value"))
        .unionByName(
            failed.select(F.lit("failure").alias("section"), F.col("sequence").alias("name"), F.col("status").alias("value"))
            .distinct()
        )
        .unionByName(params.select(F.lit("parameter").alias("section"), "name", "value"))
    )


def write_report(rows: DataFrame, path: str) -> None:
    """Write the report as JSON, one object per section, replacing earlier output.

    Each object is ``{"section": ..., "entries": [{"name": ..., "value": ...}, ...]}``
    with entries sorted by name; a report holds one entry per recording, so a
    section is a small document.
    """
    sections = rows.groupBy("section").agg(F.array_sort(F.collect_list(F.struct("name", "value"))).alias("entries"))
    sections.coalesce(1).write.mode("overwrite").json(path)


def imu_frame_check_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Verdict per listed recording.

    With ``output``: ``results`` (Parquet), ``failures`` (recordings that failed to
    load, with the reason) and ``report`` (JSON), all replacing earlier output.
    """
    results = frame_check(spark, tables_dir)
    if output:
        stored = os.path.join(output, "results")
        results.write.mode("overwrite").parquet(stored)
        results = spark.read.parquet(stored)
        failed = failures(spark, tables_dir)
        failed.write.mode("overwrite").parquet(os.path.join(output, "failures"))
        write_report(report_rows(results, failed), os.path.join(output, "report"))
    return results


def imu_report_write(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The checker's report as ``(section, name, value)`` rows; with ``output`` also as JSON."""
    rows = report_rows(frame_check(spark, tables_dir), failures(spark, tables_dir))
    if output:
        write_report(rows, output)
    return rows


def imu_verdict_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings per verdict, most frequent first, with explanation, advice and the
    number of recordings that failed to load."""
    counts = frame_check(spark, tables_dir).groupBy("verdict").agg(F.count(F.lit(1)).alias("n"))
    n_failures = failures(spark, tables_dir).select("list_name", "sequence").distinct().agg(
        F.count(F.lit(1)).alias("n_failures")
    )
    texts = sensors.verdict_texts(spark)
    return (
        counts.join(texts, "verdict", "left")
        .crossJoin(n_failures)
        .select("verdict", "n", "n_failures", "explanation", "advice")
        .orderBy(F.desc("n"), "verdict")
    )


def imu_tilt_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tilt bounds separating OK recordings from frame-inconsistent ones."""
    results = frame_check(spark, tables_dir)
    bounds = results.agg(
        (F.max(F.when(F.col("verdict") == "OK", F.col("tilt_deg"))) + 1.0).alias("low"),
        (F.min(F.when(F.col("verdict") == "FRAME-INCONSISTENTE", F.col("tilt_deg"))) - 1.0).alias("high"),
    )
    return bounds.select(
        "low", "high", F.coalesce(F.col("low") < F.col("high"), F.lit(False)).alias("separable")
    )


def imu_align_frames(spark: SparkSession, tables_dir: str, tilt_gate: float = 20.0) -> DataFrame:
    """Features of every sample, rotated by the residual rotation where the recording
    is tilted beyond ``tilt_gate``."""
    s = samples(spark, tables_dir)
    features = sensors.global_frame(s)
    rotation = sensors.residual_rotation(s, features)
    tilt = sensors.gravity_tilt(features)
    return sensors.apply_rotation(features, rotation, tilt, tilt_gate)


def imu_smoothed_alignment(
    spark: SparkSession, tables_dir: str, tilt_gate: float = 20.0, half_width: int = sensors.SMOOTHING_HALF_WIDTH
) -> DataFrame:
    """Frame alignment with the rotation fitted to smoothed, time-differentiated positions.

    Positions are smoothed by a centred moving average of ``2 * half_width + 1``
    samples and differentiated twice with the recorded timestamps; the rotation
    mapping measured global acceleration onto that acceleration plus gravity is
    applied to recordings tilted beyond ``tilt_gate``.  Output as
    :func:`imu_align_frames`: ``(sequence, sample_no, g_*, a_*, aligned)``.
    """
    s = samples(spark, tables_dir)
    features = sensors.global_frame(s)
    rotation = sensors.fit_rotation(sensors.smoothed_targets(s, features, half_width), features)
    return sensors.apply_rotation(features, rotation, sensors.gravity_tilt(features), tilt_gate)


def imu_rotor_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift that remains when the constant rotation is fitted over the whole recording instead of its first sample."""
    return sensors.rotor_fit(samples(spark, tables_dir))


def repair_recordings_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Give the attitude of frame-inconsistent recordings the axis remap it lacks, and check them again.

    ``(sequence, verdict, remap, new_tilt_deg, new_verdict)`` of every checked recording.
    With ``output``, the samples of all of them are written with the new attitude.
    """
    s = checked_samples(spark, tables_dir)
    work = scratch_path(spark, "repair")
    checked = materialize(verdicts(s), os.path.join(work, "verdicts"))
    tilted = s.join(checked.where("verdict = 'FRAME-INCONSISTENTE'").select("sequence"), "sequence", "left_semi")
    features = materialize(sensors.global_frame(tilted), os.path.join(work, "features"))
    sums = sensors.rotation_sums(sensors.second_difference_targets(tilted, features), features)
    remaps = materialize(sensors.best_remap(sums).where(F.col("remap") != sensors.NO_REMAP), os.path.join(work, "remaps"))
    if output:
        sensors.remap_attitude(s, remaps).write.mode("overwrite").parquet(output)
    changed = tilted.join(remaps.select("sequence"), "sequence", "left_semi")
    again = verdicts(sensors.remap_attitude(changed, remaps)).select(
        "sequence", F.col("tilt_deg").alias("new_tilt_deg"), F.col("verdict").alias("new_verdict"), F.lit(True).alias("changed")
    )
    return checked.join(remaps, "sequence", "left").join(again, "sequence", "left").select(
        "sequence", "verdict", F.coalesce("remap", F.lit(sensors.NO_REMAP)).alias("remap"),
        F.when(F.col("changed"), F.col("new_tilt_deg")).otherwise(F.col("tilt_deg")).alias("new_tilt_deg"),
        F.coalesce("new_verdict", "verdict").alias("new_verdict"),
    )


def check_recording_folders_job(
    spark: SparkSession, root: str, listed: DataFrame | None = None, output: str | None = None
) -> DataFrame:
    """The frame check of recordings stored as ``<root>/<name>/processed/data.csv``.

    ``(sequence, status, missing_columns, n_samples, verdict)`` for every recording named by
    ``listed``, a table of list lines, or for every folder without one.  Recordings without
    a file or with columns missing are reported, and the others are checked all the same.
    With ``output``, a JSON report of parameters, verdicts and failures is written.
    """
    files, measured = recording_files(spark, root)
    files = materialize(files, scratch_path(spark, "recording-files"))
    names = files.select("sequence") if listed is None else sensors.listed_names(listed).select("sequence").distinct()
    status = F.when(F.col("missing_columns").isNull(), "missing").when(F.size("missing_columns") > 0, "missing_columns").otherwise("ok")
    found = names.join(files, "sequence", "left").select(
        "sequence", status.alias("status"), F.coalesce("missing_columns", F.array().cast("array<string>")).alias("missing_columns"),
        F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples"),
    )
    sound = materialize(
        measured.join(found.where("status = 'ok'").select("sequence"), "sequence", "left_semi"), scratch_path(spark, "recordings")
    )
    results = found.join(verdicts(sound).select("sequence", "verdict"), "sequence", "left")
    if output:
        stored = os.path.join(output, "results")
        results.write.mode("overwrite").parquet(stored)
        results = spark.read.parquet(stored)
        write_report(report_rows(results.where("status = 'ok'"), results.where("status <> 'ok'")), os.path.join(output, "report"))
    return results


def grouped_split(spark: SparkSession, tables_dir: str, val_ratio: str = "0.12", seed: int = 42) -> DataFrame:
    """Hold out whole recordings for validation within groups, reproducibly by seed.

    Recordings named by a list of test recordings are ``test``.  The others are grouped by
    their names up to the last underscore.  In a group of n they are ordered by a seeded
    hash and the first ``min(n - 1, ceil(val_ratio * n))`` go to ``val``, so every group
    keeps one in ``train``.  If all groups have one recording only, they count as one group
    for this.  ``val_ratio`` is a decimal number given as text, so that it is exact.
    """
    named = recording_inventory(spark, tables_dir).where(F.col("status") == "ok").groupBy("sequence").agg(
        F.max(F.col("list_name").startswith("list_test")).alias("test")
    )
    group = F.when(F.col("sequence").contains("_"), F.regexp_extract("sequence", r"^(.*)_[^_]*$", 1)).otherwise(F.col("sequence"))
    order = F.md5(F.concat(F.lit(f"{seed}:"), F.col("sequence")))
    keyed = materialize(named.select("sequence", "test", group.alias("group_name"), order.alias("h")), scratch_path(spark, "split"))
    others = keyed.where(~F.col("test"))
    alone = others.groupBy("group_name").count().where("count > 1").isEmpty()
    unit = F.lit("") if alone else F.col("group_name")
    placed = with_positions(others.withColumn("unit", unit), ["h", "sequence"], ["unit"])
    sizes = placed.groupBy("unit").agg(F.count(F.lit(1)).alias("n"))
    quota = F.least(F.col("n") - 1, F.ceil(F.col("n") * F.lit(Decimal(val_ratio))))
    split = placed.join(sizes, "unit").select(
        "sequence", "group_name", F.when(F.col("position") < quota, "val").otherwise("train").alias("split")
    )
    return split.unionByName(keyed.where("test").select("sequence", "group_name", F.lit("test").alias("split")))


def training_windows_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Windows of aligned features with the velocity to learn from them, and the side of the split they belong to.

    ``(sequence, start_no, split, features, vel_x, vel_y)``.  With ``output``, the windows are
    written to ``output/windows`` in a folder for each split, and the number of unusable ones
    of every recording to ``output/left_out``.
    """
    split = materialize(grouped_split(spark, tables_dir).select("sequence", "split"), scratch_path(spark, "split"))
    features = imu_align_frames(spark, tables_dir).join(split, "sequence", "left_semi")
    windows = sensors.motion_windows(features, samples(spark, tables_dir)).join(split, "sequence")
    usable = windows.where("usable").select("sequence", "start_no", "split", "features", "vel_x", "vel_y")
    if output:
        stored = materialize(windows, scratch_path(spark, "windows"))
        write_records(stored.where("usable").select(*usable.columns), os.path.join(output, "windows"), ["split"])
        left_out = stored.groupBy("sequence").agg(F.count_if(~F.col("usable")).alias("left_out"))
        write_records(left_out, os.path.join(output, "left_out"))
        return spark.read.schema(usable.schema).parquet(os.path.join(output, "windows")).select(*usable.columns)
    return usable


def _qmul_sql(a: str, b: str, conj_b: bool = False) -> list[str]:
    """SQL for the Hamilton product of quaternions with column prefixes ``a`` and ``b``."""
    s = "-" if conj_b else ""
    aw, ax, ay, az = (f"{a}_{c}" for c in "wxyz")
    bw, bx, by, bz = (f"{b}_w", f"({s}{b}_x)", f"({s}{b}_y)", f"({s}{b}_z)")
    return [
        f"{aw}*{bw} - {ax}*({bx}) - {ay}*({by}) - {az}*({bz})",
        f"{aw}*({bx}) + {ax}*{bw} + {ay}*({bz}) - {az}*({by})",
        f"{aw}*({by}) - {ax}*({bz}) + {ay}*{bw} + {az}*({bx})",
        f"{aw}*({bz}) + {ax}*({by}) - {ay}*({bx}) + {az}*{bw}",
    ]


def _quat_cols(exprs: list[str], prefix: str) -> str:
    return ", ".join(f"{e} AS {prefix}_{c}" for e, c in zip(exprs, "wxyz"))


def _rotate_sql(v: str, out: str) -> str:
    """Vector part of q * (0, v) * conj(q) for the quaternion columns ``q_*``."""
    t = [f"-(q_x*{v}_x + q_y*{v}_y + q_z*{v}_z)",
         f"(q_w*{v}_x + q_y*{v}_z - q_z*{v}_y)",
         f"(q_w*{v}_y - q_x*{v}_z + q_z*{v}_x)",
         f"(q_w*{v}_z + q_x*{v}_y - q_y*{v}_x)"]
    tw, tx, ty, tz = (f"({e})" for e in t)
    return ", ".join([
        f"-{tw}*q_x + {tx}*q_w - {ty}*q_z + {tz}*q_y AS {out}_x",
        f"-{tw}*q_y + {tx}*q_z + {ty}*q_w - {tz}*q_x AS {out}_y",
        f"-{tw}*q_z - {tx}*q_y + {ty}*q_x + {tz}*q_w AS {out}_z",
    ])


_MEASURED = ", ".join(f"count({c}) > 0" for c in sensors.MEASUREMENTS).replace(", ", " AND ")

# Samples of complete recordings with their rotor and per-sample attitude q = rotor * rv.
ORIENTED_SQL = f"""ok AS (SELECT sequence FROM imu_samples GROUP BY sequence HAVING {_MEASURED}),
s AS (SELECT * FROM imu_samples WHERE sequence IN (SELECT sequence FROM ok)),
first AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY sequence ORDER BY sample_no) = 1),
rot AS (SELECT sequence, {_quat_cols(_qmul_sql("ori", "rv", conj_b=True), "rotor")} FROM first),
q AS (SELECT s.*, {_quat_cols(_qmul_sql("rotor", "rv"), "q")} FROM s JOIN rot USING (sequence)),
gf AS (SELECT sequence, sample_no, {_rotate_sql("gyro", "g")}, {_rotate_sql("acce", "a")} FROM q)"""

IMU_GLOBAL_FRAME_SQL = f"WITH {ORIENTED_SQL} SELECT sequence, sample_no, g_x, g_y, g_z, a_x, a_y, a_z FROM gf"

IMU_GRAVITY_TILT_SQL = f"""WITH {ORIENTED_SQL},
m AS (
  SELECT sequence,
         CASE WHEN count(*) FILTER (WHERE a_x IS NULL OR a_y IS NULL OR a_z IS NULL) > 0 THEN 'NaN'::DOUBLE ELSE avg(a_x) END AS mx,
         CASE WHEN count(*) FILTER (WHERE a_x IS NULL OR a_y IS NULL OR a_z IS NULL) > 0 THEN 'NaN'::DOUBLE ELSE avg(a_y) END AS my,
         CASE WHEN count(*) FILTER (WHERE a_x IS NULL OR a_y IS NULL OR a_z IS NULL) > 0 THEN 'NaN'::DOUBLE ELSE avg(a_z) END AS mz
  FROM gf GROUP BY sequence
),
u AS (
  SELECT sequence, mx / nullif(sqrt(mx*mx + my*my + mz*mz), 0) AS u_x, my / nullif(sqrt(mx*mx + my*my + mz*mz), 0) AS u_y,
         mz / nullif(sqrt(mx*mx + my*my + mz*mz), 0) AS u_z
  FROM m
)
SELECT sequence, u_x, u_y, u_z,
       degrees(acos(CASE WHEN isnan(u_z) THEN u_z ELSE least(greatest(u_z, -1.0), 1.0) END)) AS tilt_deg
FROM u"""

IMU_DRIFT_SQL = f"""WITH {ORIENTED_SQL},
d AS (SELECT sequence, {_qmul_sql("q", "ori", conj_b=True)[0]} AS d_w FROM q),
a AS (
  SELECT sequence, degrees(2 * acos(CASE WHEN isnan(abs(d_w)) THEN abs(d_w) ELSE least(greatest(abs(d_w), 0.0), 1.0) END)) AS angle
  FROM d
)
SELECT sequence,
       CASE WHEN count(*) FILTER (WHERE angle IS NULL OR isnan(angle)) > 0 THEN 'NaN'::DOUBLE
            ELSE quantile_cont(angle, 0.5) END AS drift_p50_deg,
       CASE WHEN count(*) FILTER (WHERE angle IS NULL OR isnan(angle)) > 0 THEN 'NaN'::DOUBLE
            ELSE quantile_cont(angle, 0.9) END AS drift_p90_deg
FROM a GROUP BY sequence"""

_BROKEN = " + ".join(f"(({c} IS NULL) OR NOT isfinite({c}))::BIGINT" for c in sensors.FEATURES)

IMU_SAMPLING_HEALTH_SQL = f"""WITH {ORIENTED_SQL},
t AS (
  SELECT sequence, sample_no, time,
         (time - lag(time) OVER (PARTITION BY sequence ORDER BY sample_no)) / 1e9 AS dt
  FROM s
),
h AS (
  SELECT sequence, count(*) AS n_samples, (arg_max(time, sample_no) - arg_min(time, sample_no)) / 1e9 AS duration_s,
         1.0 / nullif(quantile_cont(dt, 0.5), 0) AS rate_hz, count(*) FILTER (WHERE dt <= 0) AS n_bad_dt
  FROM t GROUP BY sequence
),
nf AS (SELECT sequence, sum({_BROKEN})::BIGINT AS non_finite FROM gf GROUP BY sequence)
SELECT sequence, n_samples, duration_s, rate_hz, non_finite, n_bad_dt FROM h JOIN nf USING (sequence)"""
