"""Idempotent merges of accepted bookings into the stored ledgers.

A merge never rewrites stored rows: an id that is already stored keeps its stored row, and
only new ids are appended.  Merging the same accepted bookings twice therefore changes
nothing, which makes a retried or replayed batch harmless.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_tickets(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """The stored tickets plus the accepted ones whose ticket id is new."""
    named = accepted.filter("ticketid IS NOT NULL").join(stored.select("ticketid"), "ticketid", "left_anti")
    # A ticket without an id is known by all its values, so a repeated merge adds nothing.
    held = stored.filter("ticketid IS NULL").alias("held")
    nameless = accepted.filter("ticketid IS NULL").alias("new")
    same = reduce(Column.__and__, (F.col(f"held.{c}").eqNullSafe(F.col(f"new.{c}")) for c in stored.columns if c != "ticketid"))
    added = [df.select(*stored.columns) for df in (named, nameless.join(held, same, "left_anti"))]
    return stored.unionByName(added[0]).unionByName(added[1])


def merge_manifests(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """The stored manifests (with their items) plus the accepted ones whose id is new."""
    new = accepted.join(stored.select("manifestid"), "manifestid", "left_anti")
    return stored.unionByName(new.select(*stored.columns))
