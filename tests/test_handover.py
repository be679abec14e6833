"""Connector hand-overs and text scans: no value and no line may change or vanish."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from cinelake.sources import text_files
from cinelake.workspace import new_run

ROWS = [(" outer ", 1, 0.25), ("comma, \"quote\" \\ é", 2, None), ("two\nlines", None, 1e-9), (None, 4, 3.0), ("", 5, 1.0), ("NULL", 6, 2.0)]


def test_lines_are_numbered_from_one_scan(spark):
    run = new_run(spark, "lines_test")
    lines = [f"line {i} {'x' * (i % 50)}" for i in range(2000)]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(run.child("text"))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "5000")
        numbered = text_files.read_text_lines(spark, run.child("text"))
        spark.conf.set(key, "70000")  # other splits from here on
        rows = numbered.orderBy("line_no").collect()
    finally:
        spark.conf.set(key, before)
    assert [(r.line_no, r.line) for r in rows] == list(enumerate(lines, 1))
    assert numbered.select(F.countDistinct("file_name")).first()[0] == 1
