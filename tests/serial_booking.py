"""A brute-force, one-request-at-a-time model of ticket and manifest admission, written
directly from the booking rules with plain Python over the stored tables.  The Spark
operators must agree with it."""

from __future__ import annotations

import bisect
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq


def _rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


class Tables:
    def __init__(self, folder: str, arrival_order: bool = False):
        self.stops = sorted(r["numberincruise"] for r in _rows(folder, "portincruise"))
        pic = _rows(folder, "portincruise")
        self.stop_cruise = {r["numberincruise"]: r["cruiseid"] for r in pic}
        self.stop_port = {r["numberincruise"]: r["portid"] for r in pic}
        self.depdate = {r["cruiseid"]: r["depdate"] for r in _rows(folder, "cruise")}
        self.clients = {r["clientid"] for r in _rows(folder, "client")}
        ref = _rows(folder, "refcode")
        self.cabintype = {r["code"]: r for r in ref if r["codeset"] == "cabintype"}
        self.cargotype = {r["code"]: r for r in ref if r["codeset"] == "cargotype"}
        self.ships = {r["shipid"]: r for r in _rows(folder, "ship")}
        self.cabins = {}
        for s in self.ships.values():
            for c in s["cabins"] or []:
                key = (s["shipid"], c["cabinid"])
                self.cabins[key] = None if key in self.cabins else c["typeid"]
        self.ports = {r["portid"]: r for r in _rows(folder, "port")}
        self.cargo = {r["cargoid"]: r["typeid"] for r in _rows(folder, "cargo")}
        self.tickets = _rows(folder, "ticket")
        self.manifests = _rows(folder, "shipmanifest")
        seen, reqs = set(), []
        calls = _rows(folder, "booking_request")
        for r in (calls if arrival_order else sorted(calls, key=lambda r: r["request_seq"])):
            if r["request_seq"] not in seen:
                seen.add(r["request_seq"])
                reqs.append(r)
        self.requests = reqs

    def legs(self, f, t, origin=None):
        if f is None or t is None or f >= t:
            return []
        i, j = bisect.bisect_left(self.stops, f), bisect.bisect_left(self.stops, t)
        out = self.stops[i:j]
        if origin is not None:
            out = [s for s in out if self.stop_cruise[s] == origin]
        return out

    def departure(self, fromport):
        c = self.stop_cruise.get(fromport)
        return self.depdate.get(c) if c is not None else None


def _sees(req_paid, departure) -> bool:
    return req_paid is not None and departure is not None and req_paid + dt.timedelta(days=7) <= departure


def buy_tickets(t: Tables, same_cruise: bool = False) -> dict[int, tuple]:
    stored_ids = {r["ticketid"] for r in t.tickets}
    by_cabin: dict = {}
    for r in t.tickets:
        origin = t.stop_cruise.get(r["fromport"]) if same_cruise else None
        if same_cruise and origin is None:
            legs = []
        else:
            legs = t.legs(r["fromport"], r["toport"], origin)
        by_cabin.setdefault((r["shipid"], r["cabinid"]), []).append((set(legs), r["paymentdate"] is not None))
    used, out = set(), {}
    for r in t.requests:
        if r["kind"] != "ticket":
            continue
        seq = r["request_seq"]
        origin = t.stop_cruise.get(r["fromport"])
        legs = t.legs(r["fromport"], r["toport"], origin if same_cruise else None)
        if same_cruise and origin is None:
            legs = []
        typeid = t.cabins.get((r["shipid"], r["cabinid"]))
        ctype = t.cabintype.get(typeid) if typeid is not None else None
        seats = ctype["seats"] if ctype else None
        rate = Decimal("0.01") if r["paymentdate"] is None else (ctype["transpcost"] if ctype else None)
        price = rate * len(legs) if rate is not None else None
        reason, first_full = None, None
        if r["ticketid"] is not None and (r["ticketid"] in stored_ids or r["ticketid"] in used):
            reason = "duplicate_id"
        elif (r["clientid"] not in t.clients
              or r["fromport"] not in t.stop_cruise or r["toport"] not in t.stop_cruise
              or seats is None or rate is None or not (Decimal("0.01") <= price <= Decimal("999999.99"))):
            reason = "invalid"
        elif same_cruise and t.stop_cruise[r["fromport"]] != t.stop_cruise[r["toport"]]:
            reason = "cross_cruise"
        else:
            sees = _sees(r["paymentdate"], t.departure(r["fromport"]))
            booked = by_cabin.get((r["shipid"], r["cabinid"]), [])
            for leg in legs:
                visible = sum(1 for ls, paid in booked if leg in ls and (paid or sees))
                if visible >= seats:
                    reason, first_full = "cabin_full", leg
                    break
        if r["ticketid"] is not None:
            used.add(r["ticketid"])
        if reason is None:
            by_cabin.setdefault((r["shipid"], r["cabinid"]), []).append(
                (set(legs), r["paymentdate"] is not None))
            out[seq] = ("accepted", None, len(legs), None, price)
        else:
            out[seq] = ("rejected", reason, len(legs), first_full, None)
    return out


def _round2(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def buy_manifests(t: Tables, same_cruise: bool = False) -> dict[int, tuple]:
    by_ship: dict = {}
    for m in t.manifests:
        origin = t.stop_cruise.get(m["fromport"]) if same_cruise else None
        legs = [] if (same_cruise and origin is None) else t.legs(m["fromport"], m["toport"], origin)
        w = sum((it["weight"] for it in m["items"] or [] if it["weight"] is not None), Decimal(0))
        by_ship.setdefault(m["shipid"], []).append((set(legs), m["paymentdate"] is not None, w))
    out = {}
    for r in t.requests:
        if r["kind"] != "manifest":
            continue
        seq = r["request_seq"]
        ship = t.ships.get(r["shipid"])
        origin = t.stop_cruise.get(r["fromport"])
        legs = t.legs(r["fromport"], r["toport"], origin if same_cruise else None)
        if same_cruise and origin is None:
            legs = []
        paid = r["paymentdate"] is not None
        rate = ship["transpcost"] if ship else None
        tonnage = ship["tonnage"] if ship else None
        ctype = t.cargotype.get(ship["typeid"]) if ship and ship["typeid"] is not None else None
        coef = ctype["costcoef"] if ctype else None
        port_of = lambda stop: t.ports.get(t.stop_port.get(stop))
        pf, pt = port_of(r["fromport"]), port_of(r["toport"])
        fee_f = pf["unloadcost"] if pf else None
        fee_t = pt["unloadcost"] if pt else None
        header = _round2(rate * len(legs)) if rate is not None else None
        items = r["cargo"]
        right = lambda it: (it["i"] in t.cargo and ship is not None and ship["typeid"] is not None
                            and t.cargo[it["i"]] == ship["typeid"])
        invalid = (r["clientid"] not in t.clients or ship is None
                   or r["fromport"] not in t.stop_cruise or r["toport"] not in t.stop_cruise
                   or header is None or not (Decimal("0.01") <= header <= Decimal("999999.99"))
                   or items is None or any(it["w"] is None for it in items)
                   or (tonnage is not None and any(right(it) and it["w"] <= 0 for it in items))
                   or coef is None or (paid and (fee_f is None or fee_t is None)))
        if invalid:
            out[seq] = ("rejected", "invalid")
            continue
        if same_cruise and t.stop_cruise[r["fromport"]] != t.stop_cruise[r["toport"]]:
            out[seq] = ("rejected", "cross_cruise")
            continue
        sees = _sees(r["paymentdate"], t.departure(r["fromport"]))
        booked = by_ship.get(r["shipid"], [])
        loads = [sum((w for ls, p, w in booked if leg in ls and (p or sees)), Decimal(0)) for leg in legs]
        if tonnage is not None and any(x >= tonnage for x in loads):
            out[seq] = ("rejected", "ship_full")
            continue
        peak = max([Decimal(0)] + loads)
        acc, overflow = Decimal(0), False
        for it in items:
            nxt = acc + it["w"]
            if abs(nxt) >= 1_000_000:
                overflow = True
                break
            if right(it) and tonnage is not None and nxt + peak <= tonnage:
                acc = nxt
        if overflow:
            out[seq] = ("rejected", "invalid")
            continue
        if not paid:
            rate, fee_f, fee_t = Decimal("0.01"), Decimal("0.01"), Decimal("0.01")
        price = _round2(rate * len(legs) * acc + (fee_f + fee_t) * (1 + coef / 100))
        if not (Decimal("0.01") <= price <= Decimal("999999.99")):
            out[seq] = ("rejected", "invalid")
            continue
        by_ship.setdefault(r["shipid"], []).append((set(legs), paid, acc))
        out[seq] = ("accepted", None, acc, price)
    return out
