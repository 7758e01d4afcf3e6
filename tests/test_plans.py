"""Plan shape: no Python evaluation, and no single task over unaggregated rows."""

import os
import re

import pytest

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def depth(line: str) -> int:
    match = re.search(r"[A-Za-z*]", line)
    return match.start() if match else 0


def single_partition_inputs(plan: str) -> list[str]:
    """For each ``Exchange SinglePartition``: the first aggregate or scan beneath it."""
    lines = [l for l in plan.split("\n") if l.strip()]
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        d = depth(line)
        for below in lines[i + 1 :]:
            if depth(below) <= d:
                break
            if "Aggregate" in below or "Scan" in below or "TableScan" in below:
                found.append(below.strip())
                break
    return found


def test_check_catches_a_global_window(spark, data_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tablekit.sources.tables import read_table

    pay = read_table(spark, os.path.join(data_dir, "sf0.01"), "staff_pay", balance=False)
    bad = pay.withColumn("r", F.row_number().over(Window.orderBy("salary")))
    firsts = single_partition_inputs(bad._jdf.queryExecution().executedPlan().toString())
    assert firsts and "Scan" in firsts[0]
