"""As-of and interval joins against brute force, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fadewatch.operators.asof import running_max
from fadewatch.operators.intervals import interval_join


def test_running_max_crosses_task_borders(spark):
    draw = random.Random(3)
    rows = [(0 if draw.random() < 0.7 else draw.randrange(1, 40), i, draw.choice([None, None, None, i % 11, i]), str(i)) for i in range(4000)]
    rows += [(90, i, None, "") for i in range(5)]
    table = spark.createDataFrame(rows, "g long, at long, v long, first string").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = running_max(table, "g", ("at",), {"most": F.col("v"), "latest": F.when(F.col("v").isNotNull(), F.struct("at", "v"))})
        spread = found.where("g = 0").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spread > 2
    seen, got = {}, {r["at"]: r for r in found.where("g < 90").collect()}
    for g, at, v, first in rows[:4000]:
        most, latest = seen.get(g, (None, None))
        if v is not None:
            most, latest = v if most is None else max(most, v), v
        seen[g] = most, latest
        assert (got[at]["g"], got[at]["first"], got[at]["most"], got[at]["latest"] and got[at]["latest"]["v"]) == (g, first, most, latest)
    assert {r["most"] for r in found.where("g = 90").collect()} == {None}
    assert running_max(table.limit(0), "g", ("at",), {"most": F.col("v")}).count() == 0


def test_interval_join_equals_a_comparison_of_all(spark):
    draw, day = random.Random(5), dt.date(1969, 12, 1)  # days before 1970 have negative numbers
    points = [(draw.randrange(3), i, day + dt.timedelta(draw.randrange(90))) for i in range(200)]
    spans = [(draw.randrange(3), i, day + dt.timedelta(a := draw.randrange(90)), day + dt.timedelta(a + draw.randrange(-3, 40))) for i in range(60)]
    spans.append((1, 60, None, day))
    left = spark.createDataFrame(points, "k long, p long, day date")
    right = spark.createDataFrame(spans, "k long, s long, a date, z date")
    wanted = sorted((p, s) for k, p, d in points for j, s, a, z in spans if k == j and a and a <= d < z)
    for width in (1, 7, 100):
        found = interval_join(left, right, "k", "day", "a", "z", width).select("p", "s").collect()
        assert sorted(map(tuple, found)) == wanted
