"""Order of rows inside a micro-batch of a file stream."""

from __future__ import annotations

import datetime as dt

from portolan.streaming.streams import arrival_order


def test_files_come_by_time_and_need_no_limit(spark):
    # 1,500 files of one batch, the later ones with the earlier names.
    start = dt.datetime(2026, 1, 1)
    rows = [((start + dt.timedelta(minutes=i), f"/in/{9999 - i}"), r) for i in range(1500) for r in (0, 1)]
    batch = spark.createDataFrame(rows, "_file struct<time:timestamp,path:string>, _row bigint")
    got = [(r["_file"]["time"], r["_row"]) for r in arrival_order(batch).orderBy("arrival").collect()]
    assert got == [(f[0], r) for f, r in rows]
