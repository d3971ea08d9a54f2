"""Plan shape: no job plans a Cartesian product or a nested-loop join, which would not
survive larger data."""

from __future__ import annotations

import contextlib
import io

import pytest

from portolan.plans import jobs

LAZY_JOBS = [
    "route_legs", "ship_activity", "busiest_captains", "busiest_captains_passenger",
    "cruise_revenue", "client_activity", "decommission_reasons", "audit_not_null", "audit_checks",
    "audit_primary_keys", "audit_unique", "audit_foreign_keys", "audit_captain_overlaps",
    "audit_booking_spans", "cabin_occupancy", "price_tickets", "quote_tickets", "ticket_price_check",
    "displaced_holds", "ship_load", "select_cargo", "quote_manifests", "manifest_price_check",
    "overbooked_cabin_legs", "overloaded_ship_legs", "assign_ids", "approx_ship_activity",
    "approx_cruise_clients",
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_product_joins(spark, sf_small, name):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        getattr(jobs, name)(spark, sf_small).explain(mode="formatted")
    plan = buffer.getvalue()
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
