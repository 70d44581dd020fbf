"""Snapshots against books replayed message by message."""

from __future__ import annotations

import json
import random
from datetime import datetime, timezone

import pytest

from tests.test_book import changes
from tickstats.operators.book_audit import snapshot_audit
from tickstats.plans.feed_jobs import book_snapshot_audit
from tickstats.sources.tables import read_table


def audit(frames: list) -> set:
    books, since, rows = {}, {}, set()
    for frame_id, payload in sorted(frames):
        try:
            message = json.loads(payload)
        except ValueError:
            continue
        if not isinstance(message, dict) or message.get("type") not in ("snapshot", "l2update") or (entries := changes(message)) is None:
            continue
        product = message["product_id"]
        if message["type"] == "l2update":
            books.setdefault(product, {}).update({(side, price): size for side, price, size in entries})
            if product in since:
                since[product][1] += 1
            continue
        new = {level: size for level, size in {(side, price): size for side, price, size in entries}.items() if size}
        if product in since:
            old = {level: size for level, size in books[product].items() if size}
            changed = sum(old[level] != new[level] for level in old.keys() & new.keys())
            rows.add((frame_id, product, *since[product], len(new), len(new.keys() - old.keys()), len(old.keys() - new.keys()), changed))
        books[product], since[product] = new, [frame_id, 0]
    return rows


def test_snapshots_of_the_feed(spark, table_dir):
    want = audit([(r["frame_id"], r["payload"]) for r in read_table(spark, table_dir, "feed_frames").collect()])
    got = book_snapshot_audit(spark, table_dir).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_made_up_messages(spark, block_size):
    """Messages made up for the test: few levels, equal prices, removals, empty lists and bad entries."""
    rng = random.Random(4)
    entry = lambda: [rng.choice(["1", "1.0", "2", "3.50", "3.5"]), rng.choice(["0", "0.0", "1", "1.00", "2"])]
    payloads = ["[]", "no message"]
    for _ in range(300):
        message = {"product_id": rng.choice(["A", "A", "a", "B"]), "type": "l2update"}
        if rng.random() < 0.2:
            message |= {"type": "snapshot", **{side: [entry() for _ in range(rng.randrange(4))] for side in ("bids", "asks")}}
        else:
            message["changes"] = [[rng.choice(["buy", "sell"]), *entry()] for _ in range(rng.randrange(4))]
            if rng.random() < 0.1:
                message["changes"].append(["hold", "1", "1"])
        payloads.append(json.dumps(message))
    frames = list(enumerate(payloads))
    at = datetime(2026, 3, 8, tzinfo=timezone.utc)
    table = spark.createDataFrame([(i, at, p) for i, p in frames], "frame_id bigint, received_at timestamp, payload string")
    got = snapshot_audit(table, block_size).collect()
    assert len(got) > 30 and set(map(tuple, got)) == audit(frames) and len(set(got)) == len(got)
    assert snapshot_audit(table.limit(0)).isEmpty()
