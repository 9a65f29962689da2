"""Plan shapes: work stays in the JVM, groups are never gathered into one partition,
and index lookups prune folders and push their filters into the scan."""

import re

import pytest

from strata.operators import search

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan):
    """Window operators without a partition list: they gather their input in one task.

    A plan line reads ``Window [exprs], [partition], [order]``, or ``Window [exprs],
    [order]`` when there is no partition list; count the top-level bracket groups.
    """
    found = []
    for line in plan.splitlines():
        at = line.find("Window [")
        if at < 0:
            continue
        depth, groups = 0, 0
        for ch in line[at + len("Window "):]:
            if ch == "[":
                depth += 1
                groups += depth == 1
            elif ch == "]":
                depth -= 1
        if groups < 3:
            found.append(line.strip())
    return found


def test_window_check_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("g", F.col("id") % 2)
    assert unpartitioned_windows(plan_of(df.withColumn("r", F.row_number().over(Window.orderBy("id")))))
    assert not unpartitioned_windows(plan_of(df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("id")))))
