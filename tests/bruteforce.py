"""Plain-Python statements of the payload rules and the silver build, for comparison.

Slow and single-machine on purpose: they follow the rules literally, row by
row and pair by pair (joining before choosing), to check the Spark plans.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal, localcontext

LIMIT = Decimal(10) ** 12
EPOCH = dt.datetime(1970, 1, 1)


def _reject_constant(name):
    raise ValueError(name)


def parse(text):
    if text is None:
        raise ValueError("null")
    return json.loads(text, parse_float=Decimal, parse_int=Decimal, parse_constant=_reject_constant)


def is_number(v) -> bool:
    return isinstance(v, Decimal)


def price(v):
    """A JSON number as the stored price (12 places, halves up); None when not a number or too large."""
    if not is_number(v) or abs(v) >= LIMIT:
        return None
    with localcontext() as ctx:
        ctx.prec = 60
        return v.quantize(Decimal("1e-12"), rounding=ROUND_HALF_UP)


def spot_rule(payload, asset):
    try:
        obj = parse(payload)
    except ValueError:
        return ("malformed_json", None)
    if not isinstance(obj, dict):
        return ("not_object", None)
    if asset not in obj:
        return ("missing_asset", asset)
    quote = obj[asset]
    if not isinstance(quote, dict):
        return ("asset_not_object", asset)
    for cur in ("usd", "brl"):
        if cur not in quote:
            return ("missing_currency", cur)
        v = quote[cur]
        if v is None:
            return ("null_price", cur)
        if not is_number(v):
            return ("non_numeric", cur)
        if v <= 0:
            return ("non_positive", cur)
        if v >= LIMIT:
            return ("out_of_range", cur)
    return (None, None)


def ms_to_time(ms: Decimal):
    with localcontext() as ctx:
        ctx.prec = 60
        us = int((ms * 1000).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return EPOCH + dt.timedelta(microseconds=us)


def points(payload):
    """(currency, pos, time, price) of every readable item of a stored history payload."""
    try:
        obj = parse(payload)
    except ValueError:
        return []
    if not isinstance(obj, dict):
        return []
    out = []
    for cur, key in (("usd", "usd_prices"), ("brl", "brl_prices")):
        items = obj.get(key)
        if not isinstance(items, list):
            continue
        for pos, item in enumerate(items):
            if not isinstance(item, list) or len(item) < 1 or not is_number(item[0]):
                continue
            p = price(item[1]) if len(item) > 1 else None
            out.append((cur, pos, ms_to_time(item[0]), p))
    return out


def build_silver(realtime_rows, historical_rows):
    """Join every USD point to every BRL point, then keep the best candidate per key."""
    best = {}

    def offer(key, rank, row):
        if key not in best or rank > best[key][0]:
            best[key] = (rank, row)

    for r in realtime_rows:
        try:
            obj = parse(r["payload"])
        except ValueError:
            continue
        quote = obj.get(r["asset"]) if isinstance(obj, dict) else None
        if not isinstance(quote, dict):
            continue
        usd, brl = price(quote.get("usd")), price(quote.get("brl"))
        if usd is None or brl is None or usd <= 0 or brl <= 0:
            continue
        t = r["collected_at"].replace(microsecond=0)
        rank = (r["collected_at"], 1, r["id"], 0, EPOCH, -1, -1)
        offer((r["asset"], t), rank, (usd, brl, "coingecko_realtime", r["collected_at"]))

    usd_pts, brl_pts = {}, {}
    for r in historical_rows:
        for cur, pos, t, p in points(r["payload"]):
            if p is None or p <= 0:
                continue
            bucket = usd_pts if cur == "usd" else brl_pts
            bucket.setdefault((r["asset"], t), []).append((r["collected_at"], r["id"], pos, p))
    for key, usd_list in usd_pts.items():
        for uc, uid, upos, up in usd_list:
            for bc, bid, bpos, bp in brl_pts.get(key, []):
                offer(key, (uc, 0, uid, upos, bc, bid, bpos), (up, bp, "coingecko_historical", uc))

    out = set()
    for (asset, t), (_, (usd, brl, source, collected)) in best.items():
        with localcontext() as ctx:
            ctx.prec = 60
            rate = (brl / usd).quantize(Decimal("1e-4"), rounding=ROUND_HALF_UP)
        out.add((asset, t, usd, brl, rate, source, collected))
    return out
