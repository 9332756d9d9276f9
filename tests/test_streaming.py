"""Streaming ingest and daily totals against the batch result over the same bookings.

The bookings are built by the test (made-up accounts and amounts).  They
arrive in several files, one per micro-batch: later files repeat earlier
deliveries and carry bookings dated before ones already seen.  A second run
on the same checkpoint after a new file lands must add only the new rows.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from fadewatch.sources.schemas import SCHEMAS
from fadewatch.streaming.deliveries import delivery_log, ingest_deliveries
from fadewatch.streaming.ingest import ingest


def booking(tid, account, day, kind="PRIJEM", op="VKLAD", amount=100.0):
    return (tid, account, int(day.strftime("%y%m%d")), kind, op, amount, 1000.0, None, None, None)


def write_file(spark, folder, name, rows):
    """One delivery = one parquet file landing in the source folder."""
    os.makedirs(folder, exist_ok=True)
    columns = list(zip(*rows))
    arrow_types = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string()}
    table = pa.table({f.name: pa.array(list(col), arrow_types[f.dataType.simpleString()])
                      for f, col in zip(SCHEMAS["trans"].fields, columns)})
    pq.write_table(table, os.path.join(folder, name))


def deliveries():
    start = dt.date(1997, 3, 1)
    first = [booking(i, i % 3, start + dt.timedelta(days=i)) for i in range(10)]
    second = [booking(10 + i, i % 3, start + dt.timedelta(days=20 + i), "VYDAJ", "VYBER", 40.0) for i in range(5)]
    second += first[:4]  # repeated deliveries of earlier bookings
    second.append(booking(99, 2, start + dt.timedelta(days=2), "VYDAJ", None, 7.5))  # late, same day as id 2
    third = [booking(20, 2, start + dt.timedelta(days=30)), first[5], second[0]]
    return first, second, third


def batch_totals(rows):
    totals = {}
    for r in {r[0]: r for r in rows}.values():
        day = dt.datetime.strptime(str(r[2]), "%y%m%d").date()
        b, c, cr, de = totals.get((r[1], day), (0, 0, 0.0, 0.0))
        customer = r[4] in ("VYBER", "PREVOD NA UCET", "VYBER KARTOU", "VKLAD")
        totals[(r[1], day)] = (b + 1, c + customer, cr + (r[5] if r[3] == "PRIJEM" else 0.0),
                               de + (r[5] if r[3] in ("VYDAJ", "VYBER") else 0.0))
    return totals


def test_ingest_drops_repeats_keeps_late_and_restarts(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, table, ckpt = (os.path.join(work, d) for d in ("source", "table", "ckpt"))
    first, second, third = deliveries()
    write_file(spark, source, "trans_1.parquet", first)
    write_file(spark, source, "trans_2.parquet", second)
    ingest(spark, source, table, ckpt, lateness_days=60, max_files_per_trigger=1)
    got = [r["trans_id"] for r in spark.read.parquet(table).collect()]
    assert sorted(got) == sorted({r[0] for r in first + second})

    write_file(spark, source, "trans_3.parquet", third)
    ingest(spark, source, table, ckpt, lateness_days=60, max_files_per_trigger=1)
    got = [r["trans_id"] for r in spark.read.parquet(table).collect()]
    assert sorted(got) == sorted({r[0] for r in first + second + third})


def test_labels_from_several_late_deliveries_equal_single_delivery(spark, data_root):
    """The odd bookings, delivered as four date-ordered files in which each file
    repeats rows of the one before and carries bookings held back from its last
    20 days, publish the same labels as one delivery of the whole table."""
    import pandas as pd

    from fadewatch.streaming.maturation import label_maturation_stream_job, publish_labels

    odd = os.path.join(data_root, "odd")
    trans = pq.read_table(os.path.join(odd, "trans.parquet")).to_pandas()
    day = pd.to_datetime(trans["date"].astype(int).astype(str).str.zfill(6).radd("19"), format="%Y%m%d")
    cuts = day.quantile([0.25, 0.5, 0.75]).tolist()
    part = sum((day > c).astype(int) for c in cuts)
    ends = [day[part == k].max() for k in range(4)]
    held = (part < 3) & (day > part.map(lambda k: ends[k] - pd.Timedelta(days=20))) & (trans["trans_id"] % 5 == 0)
    delivery = part.where(~held, part + 1)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(work, "source")
    os.makedirs(source)
    arrow_schema = pq.read_schema(os.path.join(odd, "trans.parquet"))
    for k in range(4):
        rows = trans[delivery == k]
        if k:
            rows = pd.concat([rows, trans[delivery == k - 1].head(200)])
        pq.write_table(pa.Table.from_pandas(rows, schema=arrow_schema, preserve_index=False),
                       os.path.join(source, f"trans_{k}.parquet"))
    pub = publish_labels(spark, source, os.path.join(work, "labels"), os.path.join(work, "ckpt"),
                         max_files_per_trigger=1, end_of_input=True)
    streamed = pub.table()
    single = label_maturation_stream_job(spark, odd)
    assert streamed.count() == single.count()
    assert streamed.exceptAll(single).count() == 0 and single.exceptAll(streamed).count() == 0


def test_delivery_log_resumes_after_a_stop(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, table, ckpt = (os.path.join(work, d) for d in ("source", "table", "ckpt"))
    os.makedirs(source)
    trans = spark.createDataFrame([booking(i, 1, dt.date(1997, 3, i)) for i in (1, 2, 3)], SCHEMAS["trans"])

    def arrive(name, *rows):
        ids, trans_ids, received = zip(*rows, strict=True)
        pq.write_table(pa.table({
            "delivery_id": pa.array(ids, pa.int64()), "trans_id": pa.array(trans_ids, pa.int64()), "received": pa.array(received, pa.int32()),
        }), os.path.join(source, f"delivery_{name}.parquet"))

    def log():
        ingest_deliveries(spark, source, table, ckpt, max_files_per_trigger=1)
        rows = delivery_log(spark.read.parquet(table), trans).collect()
        return {r["received_date"].day: (r["deliveries"], r["new_bookings"], r["repeated"], r["late_bookings"], r["max_delay_days"]) for r in rows}

    arrive("1", (1, 1, 970301), (2, 2, 970302))
    assert log() == {1: (1, 1, 0, 0, 0), 2: (1, 1, 0, 0, 0)}
    arrive("2", (3, 1, 970305), (4, 3, 970305))
    wanted = {1: (1, 1, 0, 0, 0), 2: (1, 1, 0, 0, 0), 5: (2, 1, 1, 1, 2)}
    assert log() == wanted
    assert log() == wanted  # nothing new has arrived
