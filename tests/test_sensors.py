"""Synthetic recordings with planted faults, each expected to get its own verdict."""

import math

import numpy as np
import pandas as pd
import pytest

from strata.plans import sensor_jobs

N = 2001
RATE = 200.0


def quat_about(axis, degrees):
    """Unit quaternions (w, x, y, z) for rotations about one axis; ``degrees`` is an array."""
    half = np.radians(degrees) / 2.0
    q = np.zeros((len(half), 4))
    q[:, 0] = np.cos(half)
    q[:, 1 + "xyz".index(axis)] = np.sin(half)
    return q


CASES = {
    "env_s01_phoneA_0": ({}, "OK"),
    "env_s01_phoneA_1": ({"repeat_time": True}, "DADOS"),
    "env_s01_phoneA_2": ({"ori": quat_about("x", np.full(N, 90.0))}, "FRAME-INCONSISTENTE"),
    "env_s01_phoneA_3": ({"ori": quat_about("x", np.full(N, 90.0)), "swap_yz": True}, "NAO-Z-UP"),
    "env_s02_phoneA_0": ({"ori": quat_about("z", np.linspace(0, 60, N))}, "ORI-RV-INCOMPATIVEL"),
    "env_s02_phoneA_1": ({"ori": quat_about("z", np.full(N, 40.0))}, "YAW-SUSPEITO"),
    "env_s02_phoneA_2": ({"ori": quat_about("z", np.linspace(0, 20, N))}, "DERIVA"),
}


def _qmul(a, b):
    aw, ax, ay, az = a.T
    bw, bx, by, bz = b.T
    return np.stack([
        aw * bw - ax * bx - ay * by - az * bz,
        aw * bx + ax * bw + ay * bz - az * by,
        aw * by - ax * bz + ay * bw + az * bx,
        aw * bz + ax * by - ay * bx + az * bw,
    ], axis=1)


def _conj(q):
    return q * np.array([1.0, -1.0, -1.0, -1.0])


def _check_one(frame):
    """The frame check of one recording in plain numpy, following the stated rules."""
    frame = frame.sort_values("sample_no")
    ori = frame[["ori_w", "ori_x", "ori_y", "ori_z"]].to_numpy()
    rv = frame[["rv_w", "rv_x", "rv_y", "rv_z"]].to_numpy()
    rotor = _qmul(ori[:1], _conj(rv[:1]))
    q = _qmul(np.repeat(rotor, len(rv), axis=0), rv)

    def rotate(v):
        p = np.concatenate([np.zeros((len(v), 1)), v], axis=1)
        return _qmul(_qmul(q, p), _conj(q))[:, 1:]

    acc = rotate(frame[["acce_x", "acce_y", "acce_z"]].to_numpy())
    gyro = rotate(frame[["gyro_x", "gyro_y", "gyro_z"]].to_numpy())
    t = frame["time"].to_numpy()
    dt = np.diff(t) / 1e9
    non_finite = int((~np.isfinite(np.concatenate([gyro, acc], axis=1))).sum())
    mean = acc.mean(axis=0)
    u = mean / np.linalg.norm(mean)
    tilt = math.degrees(math.acos(min(1.0, max(-1.0, u[2])))) if np.isfinite(u[2]) else float("nan")
    pos = frame[["pos_x", "pos_y", "pos_z"]].to_numpy()
    vertical = "xyz"[int(np.argmin(pos.max(axis=0) - pos.min(axis=0)))]
    d = _qmul(q, _conj(ori))
    angle = np.degrees(2 * np.arccos(np.clip(np.abs(d[:, 0]), 0, 1)))
    p50, p90 = np.percentile(angle, [50, 90])
    target = (pos[2:] - 2 * pos[1:-1] + pos[:-2]) * 200.0 ** 2 + np.array([0, 0, 9.81])
    f = acc[1:-1]
    keep = np.isfinite(f).all(axis=1) & np.isfinite(target).all(axis=1)
    u_, _, vt = np.linalg.svd(f[keep].T @ target[keep])
    r = vt.T @ np.diag([1, 1, np.sign(np.linalg.det(vt.T @ u_.T))]) @ u_.T
    yaw = math.degrees(math.atan2(r[1, 0], r[0, 0]))

    def gt(x, limit):
        return bool(np.isfinite(x) and x > limit)

    if non_finite or (dt <= 0).any():
        verdict = "DADOS"
    elif gt(tilt, 5) and vertical != "z":
        verdict = "NAO-Z-UP"
    elif gt(tilt, 5):
        verdict = "FRAME-INCONSISTENTE"
    elif gt(p50, 15):
        verdict = "ORI-RV-INCOMPATIVEL"
    elif gt(abs(yaw), 25):
        verdict = "YAW-SUSPEITO"
    elif gt(p90, 15):
        verdict = "DERIVA"
    else:
        verdict = "OK"
    return verdict, tilt, p50, p90, yaw


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_frame_check_matches_numpy_on_tables(spark, data_root, scale):
    import os

    tables = os.path.join(data_root, scale)
    samples = pd.read_parquet(os.path.join(tables, "imu_samples.parquet"))
    got = {r.sequence: r for r in sensor_jobs.frame_check(spark, tables).collect()}
    assert got
    for name, row in got.items():
        # recordings with planted NaN and infinite cells make numpy warn; the results are what is compared
        with np.errstate(invalid="ignore"):
            verdict, tilt, p50, p90, yaw = _check_one(samples[samples.sequence == name])
        assert row.verdict == verdict, name
        for mine, theirs in ((row.tilt_deg, tilt), (row.drift_p50_deg, p50), (row.drift_p90_deg, p90), (row.yaw_deg, yaw)):
            assert (math.isnan(mine) and math.isnan(theirs)) or mine == pytest.approx(theirs, abs=1e-6), name
