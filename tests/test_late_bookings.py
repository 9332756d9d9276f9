"""Late bookings at each snapshot.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

from fadewatch.plans import blind_spots
from fadewatch.sources.schemas import SCHEMAS
from test_worked_examples import bookings


def test_more_rows_are_joined_in_more_tasks(spark, tmp_path, monkeypatch):
    days = range(970105, 970125)
    bookings(spark, *({"trans_id": i, "date": d} for i, d in enumerate(days))).write.parquet(f"{tmp_path}/trans.parquet")
    # The last three arrive in March, each of them twice.
    arrived = [(i, 970301 if i >= 17 else d) for i, d in enumerate(days)] + [(i, 970302) for i in (17, 18, 19)]
    spark.createDataFrame([(n, i, d) for n, (i, d) in enumerate(arrived)], SCHEMAS["delivery"]).write.parquet(f"{tmp_path}/delivery.parquet")
    monkeypatch.setattr(blind_spots, "ROWS_PER_TASK", 1)
    found = blind_spots.late_booking_impact_job(spark, str(tmp_path))
    dealt = re.findall(r"RepartitionByExpression \[trans_id#\d+L\], (\d+)", found._jdf.queryExecution().optimizedPlan().toString())
    assert dealt == ["23", "23"]
    february, march, april = (dt.date(1997, m, 1) for m in (2, 3, 4))
    assert {tuple(r) for r in found.collect()} == {(february, 1, 0, 1, 3), (march, 1, 0, 1, 3), (april, 1, 0, 0, 0)}
