"""Row-at-a-time models of the jobs, written independently of Spark.

They follow the job definitions literally with plain Python (``json.loads``,
``str.split``, explicit loops in arrival order) and serve as the brute-force
answers the Spark jobs are compared with on small tables.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

NUMERAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")
SUBSCRIBED = ("ETH-USD", "ETH-EUR")


def parse_time(s):
    if s is None or not TIME.fullmatch(s):
        return None
    try:
        fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in s else "%Y-%m-%d %H:%M:%S"
        return datetime.strptime(s, fmt)
    except ValueError:
        return None


def fits_18_8(s):
    if s is None or not NUMERAL.fullmatch(s):
        return False
    d = Decimal(s)
    return d == d.quantize(Decimal("1e-8")) and abs(d) < Decimal(10) ** 10


def keyed_stats(rows, window=10, warmup="skip_first"):
    """rows: (row_id, key, value, time) in arrival order -> dict row_id -> stats."""
    state = defaultdict(lambda: [0, Decimal(0), []])
    out = {}
    for rid, key, value, t in rows:
        st = state[key]
        st[0] += 1
        st[1] += value
        n = st[0]
        if warmup == "full" or n > 1:
            st[2] = (st[2] + [value])[-window:]
        ready = n > window if warmup == "skip_first" else n >= window
        ma = float(sum(st[2], Decimal(0))) / window if ready else None
        out[rid] = dict(key=key, idx=n, mean=float(st[1]) / n,
                        components=[float(c) for c in st[2]], moving_average=ma, event_time=t)
    return out


def capture_reason(line):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "blank", None
    f = text.split(",")
    if len(f) < 6:
        return "too_few_fields", f
    if not NUMERAL.fullmatch(f[3]):
        return "bad_price", f
    if parse_time(f[5]) is None:
        return "bad_time", f
    return None, f


def capture_rows(lines):
    """lines: (line_id, line) -> valid (line_id, category, Decimal price, time) in order."""
    out = []
    for lid, line in sorted(lines):
        reason, f = capture_reason(line)
        if reason is None:
            out.append((lid, f"{f[1]}-{f[2]}", Decimal(f[3]), parse_time(f[5])))
    return out


def feed_frame(payload):
    """Decoded object or None when the payload is not one JSON object."""
    try:
        o = json.loads(payload)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def frame_reason(o):
    if o is None:
        return "not_json"
    if o.get("type") != "l2update":
        return None
    if not isinstance(o.get("product_id"), str) or not isinstance(o.get("changes"), list) \
            or not isinstance(o.get("time"), str):
        return "missing_field"
    for e in o["changes"]:
        if not (isinstance(e, list) and len(e) >= 3 and all(isinstance(i, str) for i in e)):
            return "bad_change"
    return None


def feed_ticks(frames, products=SUBSCRIBED):
    """frames: (frame_id, payload) -> (frame_id, pos, product, side, price, size, time_text, line)."""
    out = []
    for fid, payload in sorted(frames):
        o = feed_frame(payload)
        if o is None or o.get("type") != "l2update" or frame_reason(o) is not None:
            continue
        if o["product_id"] not in products:
            continue
        t = o["time"].replace("T", " ").replace("Z", "")
        for pos, e in enumerate(o["changes"]):
            line = ",".join(["l2update", o["product_id"], e[0], e[1], e[2], t])
            out.append((fid, pos, o["product_id"], e[0], e[1], e[2], t, line))
    return out


def counted_frames(frames, products=SUBSCRIBED):
    out = []
    for fid, payload in sorted(frames):
        o = feed_frame(payload)
        if o is None or o.get("type") != "l2update" or frame_reason(o) is not None:
            continue
        if o["product_id"] in products:
            out.append((fid, len(o["changes"])))
    return out


def cap_admission(frames, cap):
    out, before = [], 0
    for fid, n in counted_frames(frames):
        out.append((fid, n, before, before < cap))
        before += n
    return out


def split_words(line):
    return line.split()
