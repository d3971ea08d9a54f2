"""Declared schemas of the stored tables and of the logical tables derived from them.

Stored tables are what lands in the lake: code lists share one ``refcode`` table, a ship
carries its cabins and its decommission act as nested values, and a manifest carries its
cargo rows.  The logical model has seventeen tables; :mod:`portolan.sources.tables` unpacks
the stored form into it.
"""

from __future__ import annotations

STORED_SCHEMAS: dict[str, str] = {
    "refcode": (
        "codeset string, code int, name string, costcoef decimal(5,2), seats int, "
        "transpcost decimal(8,2)"
    ),
    "port": (
        "portid bigint, latitude decimal(6,4), longitude decimal(7,4), portname string, "
        "staycost decimal(9,2), unloadcost decimal(9,2), countrycode int"
    ),
    "cargo": "cargoid bigint, typeid int",
    "captain": (
        "captainid bigint, passeries int, pasnumber int, lname string, fname string, "
        "patr string, seniority int, permiss boolean"
    ),
    "client": (
        "clientid bigint, passeries int, pasnumber int, lname string, fname string, "
        "patr string, photo string"
    ),
    "ship": (
        "shipid bigint, shipname string, shiptype string, status string, made date, "
        "servcost decimal(9,2), shiprank string, typeid int, tonnage decimal(9,3), "
        "transpcost decimal(9,3), cabins array<struct<cabinid:int,typeid:int>>, "
        "decommission struct<actid:bigint,decommissiondate:date,reasonid:int>"
    ),
    "cruise": (
        "cruiseid bigint, depdate date, ardate date, distance decimal(10,1), warships int"
    ),
    "portincruise": "numberincruise bigint, cruiseid bigint, portid bigint",
    "shipincruise": "cruiseid bigint, shipid bigint, captainid bigint",
    "ticket": (
        "ticketid bigint, clientid bigint, fromport bigint, toport bigint, shipid bigint, "
        "cabinid int, ticketcost decimal(8,2), paymentdate date"
    ),
    "shipmanifest": (
        "manifestid bigint, shipid bigint, clientid bigint, fromport bigint, toport bigint, "
        "totalcost decimal(8,2), paymentdate date, "
        "items array<struct<cargoid:bigint,weight:decimal(9,3)>>"
    ),
    "booking_request": (
        "request_seq bigint, kind string, received_at timestamp, ticketid bigint, "
        "clientid bigint, fromport bigint, toport bigint, shipid bigint, cabinid int, "
        "paymentdate date, cargo array<struct<i:bigint,w:decimal(9,3)>>"
    ),
}

STORED_TABLES: tuple[str, ...] = tuple(STORED_SCHEMAS)

# The code lists kept in refcode, keyed by the logical table each one stands for.
CODESETS: tuple[str, ...] = ("country", "cargotype", "cabintype", "decommissionreason")

# Logical tables in declared column order.
LOGICAL_SCHEMAS: dict[str, str] = {
    "country": "countrycode int, countryname string",
    "port": STORED_SCHEMAS["port"],
    "cruise": STORED_SCHEMAS["cruise"],
    "portincruise": STORED_SCHEMAS["portincruise"],
    "captain": STORED_SCHEMAS["captain"],
    "cargotype": "typeid int, typename string, costcoef decimal(5,2)",
    "cargo": STORED_SCHEMAS["cargo"],
    "ship": (
        "shipid bigint, shipname string, shiptype string, status string, made date, "
        "servcost decimal(9,2), shiprank string, typeid int, tonnage decimal(9,3), "
        "transpcost decimal(9,3)"
    ),
    "shipincruise": STORED_SCHEMAS["shipincruise"],
    "client": STORED_SCHEMAS["client"],
    "shipmanifest": (
        "manifestid bigint, shipid bigint, clientid bigint, fromport bigint, toport bigint, "
        "totalcost decimal(8,2), paymentdate date"
    ),
    "shipmanifestrow": "manifestid bigint, position int, cargoid bigint, weight decimal(9,3)",
    "decommissionreason": "reasonid int, reasonname string",
    "actofdecommission": "actid bigint, shipid bigint, decommissiondate date, reasonid int",
    "cabintype": "typeid int, typename string, seats int, transpcost decimal(8,2)",
    "cabin": "shipid bigint, cabinid int, typeid int",
    "ticket": STORED_SCHEMAS["ticket"],
}

TICKET_REQUEST_SCHEMA = (
    "request_seq bigint, ticketid bigint, clientid bigint, fromport bigint, toport bigint, "
    "shipid bigint, cabinid int, paymentdate date"
)
MANIFEST_REQUEST_SCHEMA = (
    "request_seq bigint, shipid bigint, clientid bigint, fromport bigint, toport bigint, "
    "paymentdate date, cargo array<struct<i:bigint,w:decimal(9,3)>>"
)
