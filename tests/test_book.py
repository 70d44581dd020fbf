"""Best bid and ask against a book replayed message by message."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from tickstats.operators.book import best_quotes
from tickstats.plans.feed_jobs import order_book_quotes
from tickstats.sources.tables import read_table

NUMERAL = re.compile(r"0*[0-9]{1,10}(\.[0-9]{1,8}0*)?")


def changes(message: dict) -> list | None:
    """The (side, price, size) settings of a message, None if it is to be skipped."""
    if message.get("type") == "snapshot":
        lists = message.get("bids"), message.get("asks")
        if not all(isinstance(part, list) for part in lists):
            return None
        entries = [[side, *e] if isinstance(e, list) else e for side, part in zip(("buy", "sell"), lists) for e in part]
    else:
        entries = message.get("changes")
    if not isinstance(message.get("product_id"), str) or not isinstance(entries, list):
        return None
    for e in entries:
        if not isinstance(e, list) or len(e) < 3 or e[0] not in ("buy", "sell") or not all(isinstance(n, str) and NUMERAL.fullmatch(n) for n in e[1:3]):
            return None
    return [(e[0], Decimal(e[1]), Decimal(e[2])) for e in entries]


def replay(frames: list) -> dict:
    books: dict = {}
    quotes = {}
    for frame_id, payload in sorted(frames):
        try:
            message = json.loads(payload)
        except ValueError:
            continue
        if not isinstance(message, dict) or message.get("type") not in ("snapshot", "l2update") or (entries := changes(message)) is None:
            continue
        if message["type"] == "snapshot":
            books[message["product_id"]] = {}
        book = books.setdefault(message["product_id"], {})
        for side, price, size in entries:
            book[side, price] = size
        bids, asks = ([(p, s) for (side, p), s in book.items() if side == want and s] for want in ("buy", "sell"))
        quotes[frame_id] = (message["product_id"], *max(bids, default=(None, None)), *min(asks, default=(None, None)))
    return quotes


def found(rows: list) -> dict:
    assert len({r["frame_id"] for r in rows}) == len(rows)
    return {r["frame_id"]: (r["product_id"], r["best_bid"], r["bid_size"], r["best_ask"], r["ask_size"]) for r in rows}


@pytest.mark.parametrize("block_size", [64, 1 << 16])
def test_quotes_of_the_feed(spark, small, block_size):
    frames = read_table(spark, small, "feed_frames")
    rows = best_quotes(frames, block_size).collect()
    assert found(rows) == replay([(r["frame_id"], r["payload"]) for r in frames.collect()])
    assert order_book_quotes(spark, small).count() == len(rows) > 100


def test_odd_messages(spark):
    """Messages made up for the test: empty lists, equal prices, removals and bad entries."""
    def update(*entries, product="A", kind="l2update", **more):
        return json.dumps({"type": kind, "product_id": product, "changes": list(entries), **more})
    payloads = [
        update(), update(["buy", "1.0", "2"]), update(["buy", "1.00", "3"], ["sell", "0.5", "1"]), update(["buy", "1", "0.000"]),
        update(["buy", "9", "1"], ["hold", "1", "1"]), update(["buy", "9"]), update(["buy", "-9", "1"]), update(["buy", "9", 1]),
        update(["buy", "1.123456789", "1"]), update(["buy", "9999999999.99999999", "1", "more"]), update(["buy", "7", "1"], product="a"),
        update(kind="snapshot", bids=[["3", "1"], ["3.0", "2"]], asks=[]), update(kind="snapshot", bids=[]), update(["sell", "0", "1"]),
        update(kind="snapshot", bids=[], asks=[]), update(["sell", "4", "1"]), update(product=None), "[]", "no message", update(["sell", "4", "0"]),
    ]
    frames = list(enumerate(payloads))
    at = datetime(2026, 3, 8, 2, 30, tzinfo=timezone.utc)
    table = spark.createDataFrame([(i, at, p) for i, p in [*frames, (99, None)]], "frame_id bigint, received_at timestamp, payload string")
    for block_size in (1, 3, 100):
        rows = best_quotes(table, block_size)
        assert found(rows.collect()) == replay(frames)
        assert rows.filter(f"unix_seconds(received_at) != {int(at.timestamp())}").isEmpty()
    assert best_quotes(table.limit(0)).isEmpty()
