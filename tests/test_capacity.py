"""Releasing holds removes exactly the expired ones, and a second run finds none."""

from __future__ import annotations

from portolan.operators.capacity import with_expiry
from portolan.plans import jobs
from portolan.sources.tables import read_tables


def test_released_holds_leave_the_tables(spark, sf_small, tmp_path):
    released = jobs.release_expired_holds(spark, sf_small, out_dir=str(tmp_path))
    db = read_tables(spark, sf_small, ["ticket", "shipmanifest", "portincruise", "cruise"])
    for name in ("ticket", "shipmanifest"):
        gone = released.filter(released.table == name).count()
        left = spark.read.parquet(f"{tmp_path}/{name}")
        assert gone > 0
        assert left.columns == db[name].columns
        assert left.count() + gone == db[name].count()
        assert left.filter("paymentdate is not null").count() == db[name].filter("paymentdate is not null").count()
        assert with_expiry(left, db["portincruise"], db["cruise"], jobs.PERIOD_CLOSE).filter("expired").isEmpty()
