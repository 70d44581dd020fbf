"""Feed jobs against the row-at-a-time model and hand-made frames."""

from __future__ import annotations

from decimal import Decimal

from tests import models
from tests.helpers import assert_rows_match, read_pandas
from tickstats.operators import feed
from tickstats.operators.book import book_frames
from tickstats.plans import feed_jobs


def _frames(root):
    f = read_pandas(root, "feed_frames")
    return list(zip(f.frame_id, f.payload))


def test_capture_feed_ticks(spark, table_dir):
    exp = {(t[0], t[1]): dict(line=t[7]) for t in models.feed_ticks(_frames(table_dir))}
    act = {(r["frame_id"], r["pos"]): r.asDict() for r in feed_jobs.capture_feed_ticks(spark, table_dir).collect()}
    assert_rows_match(act, exp, ["line"])


def test_subscription_ticks_equal_subscribed_products(spark, table_dir):
    subs = read_pandas(table_dir, "feed_subscriptions")
    products = set(subs[(subs.channel == "level2") & subs.active].product_id)
    exp = {(t[0], t[1]): dict(line=t[7]) for t in models.feed_ticks(_frames(table_dir), products)}
    act = {(r["frame_id"], r["pos"]): r.asDict()
           for r in feed_jobs.feed_subscription_ticks(spark, table_dir).collect()}
    assert_rows_match(act, exp, ["line"])


def test_invalid_frames(spark, table_dir):
    exp = {}
    for fid, payload in _frames(table_dir):
        reason = models.frame_reason(models.feed_frame(payload))
        if reason:
            exp[fid] = dict(reason=reason, payload=payload)
    act = {r["frame_id"]: r.asDict() for r in feed_jobs.invalid_frames(spark, table_dir).collect()}
    assert_rows_match(act, exp, ["reason", "payload"])


def test_cap_admission_and_topic(spark, table_dir):
    frames = _frames(table_dir)
    total = sum(n for _, n in models.counted_frames(frames))
    for cap in (0, 1, total // 2, total + 5):
        exp = {f: dict(n_ticks=n, ticks_before=b, admitted=a) for f, n, b, a in models.cap_admission(frames, cap)}
        act = {r["frame_id"]: r.asDict() for r in feed_jobs.capture_cap_admission(spark, table_dir, cap).collect()}
        assert_rows_match(act, exp, ["n_ticks", "ticks_before", "admitted"])
        admitted = {f for f, *_, a in models.cap_admission(frames, cap) if a}
        exp_t = {(t[0], t[1]): dict(value=t[7].encode("utf-8"), key=None)
                 for t in models.feed_ticks(frames) if t[0] in admitted}
        act_t = {(r["frame_id"], r["pos"]): dict(value=bytes(r["value"]), key=r["key"])
                 for r in feed_jobs.capture_feed_topic(spark, table_dir, cap).collect()}
        assert_rows_match(act_t, exp_t, ["value", "key"])


def test_feed_stats(spark, table_dir):
    frames = _frames(table_dir)
    ticks = [t for t in models.feed_ticks(frames) if models.NUMERAL.fullmatch(t[4])]
    rows = [((t[0], t[1]), f"{t[2]}-{t[3]}", Decimal(t[4]), models.parse_time(t[6])) for t in ticks]
    per_row = models.keyed_stats(rows)
    act = {(r["frame_id"], r["pos"]): r.asDict() for r in feed_jobs.live_feed_stats(spark, table_dir).collect()}
    exp = {k: dict(v, category=v["key"]) for k, v in per_row.items()}
    assert_rows_match(act, exp, ["category", "idx", "mean", "components", "moving_average", "event_time"])
    last = {}
    for k, key, _, _ in rows:
        last[key] = dict(per_row[k], last_frame_id=k[0], last_pos=k[1])
    act = {r["category"]: r.asDict() for r in feed_jobs.feed_final_stats(spark, table_dir).collect()}
    assert_rows_match(act, last, ["last_frame_id", "last_pos", "idx", "mean", "moving_average", "event_time"])


# Frames made up for this test: odd JSON shapes around the rules.
ODD_FRAMES = [
    (1, '{"type":"l2update","product_id":"ETH-USD","changes":[["buy","10.00","1.0"]],"time":"2024-01-01T10:00:01.000000Z"}'),
    (2, '{"type":"l2update","product_id":"ETH-USD","changes":[["buy",10,"1.0"]],"time":"2024-01-01T10:00:02Z"}'),
    (3, '{"type":"l2update","product_id":"ETH-USD","changes":[["buy","1"]],"time":"2024-01-01T10:00:03Z"}'),
    (4, '{"type":"l2update","product_id":5,"changes":[],"time":"2024-01-01T10:00:04Z"}'),
    (5, '{"type":"l2update","product_id":"ETH-EUR","changes":[],"time":"2024-01-01T10:00:05Z"}'),
    (6, '[1,2,3]'),
    (7, '{"type":"l2up'),
    (8, '{"type":"heartbeat"}'),
    (9, '{"product_id":"ETH-USD","changes":[["buy","1","1"]]}'),
    (10, '{"type":"l2update","product_id":"ETH-USD","changes":[["buy",null,"1"]],"time":"t"}'),
    (11, '{"type":"l2update","product_id":"eth-usd","changes":[["sell","2.5","0"]],"time":"2024-01-01T10:00:06Z"}'),
    (12, '{"type":"l2update","product_id":"ETH-USD","changes":[["sell","2.5","0","x"],["buy","-1","0.00000000"]],"time":"2024-01-01T10:00:07.5Z"}'),
    (13, ' {"type":"l2update","product_id":"ETH-USD","changes":"none","time":"2024-01-01T10:00:08Z"} '),
    (14, '{"type":"l2update","product_id":"ETH-USD","changes":[["buy","1","1"]],"time":"2024-01-01T10:00:09Z"} {"a":1}'),
    (15, '{"type":"l2update","product_id":"ETH-USD","changes":[["buy","1","1"]],"time":"2024-01-01T10:00:10Z"}}'),
    (16, '{"type":"heartbeat"},{"type":"l2update"}'),
    (17, '{"type":"l2update","product_id":"ETH-EUR","changes":[["buy","1","1"]],"time":"2024-01-01T10:00:11Z"}\n'),
    (18, ''),
]


def test_odd_frames_against_model(spark):
    df = spark.createDataFrame([(f, None, p) for f, p in ODD_FRAMES], "frame_id long, received_at timestamp, payload string")
    reasons = {r["frame_id"]: r["reason"] for r in feed.invalid_frames(df).collect()}
    exp = {f: models.frame_reason(models.feed_frame(p)) for f, p in ODD_FRAMES}
    assert reasons == {f: r for f, r in exp.items() if r}
    lines = {(r["frame_id"], r["pos"]): r["line"] for r in
             feed.frame_ticks(feed.counted_frames(df)).collect()}
    assert lines == {(t[0], t[1]): t[7] for t in models.feed_ticks(ODD_FRAMES)}
    decoded = {r["frame_id"]: r for r in feed.decode_frames(df).collect()}
    assert decoded[6]["parsed"] is False and decoded[7]["parsed"] is False
    assert [decoded[i]["parsed"] for i in (14, 15, 16, 17, 18)] == [False, False, False, True, False]
    assert decoded[2]["changes"] is None and decoded[10]["changes"] is None
    assert decoded[3]["changes"] == [["buy", "1"]]
    assert decoded[4]["product_id"] is None and decoded[13]["changes"] is None
    flat = {(r["frame_id"], r["pos"]): r for r in feed.flatten_feed_ticks(df).collect()}
    assert (3, 0) not in flat and (11, 0) in flat and flat[(11, 0)]["product_id"] == "eth-usd"
    assert flat[(12, 1)]["price"] == Decimal("-1") and flat[(12, 0)]["size"] == Decimal("0")
    assert str(flat[(12, 1)]["event_time"]) == "2024-01-01 10:00:07.500000"


def test_topic_messages_decode_back_to_ticks(spark, small):
    """Feed ticks sent as topic messages decode strictly to the same fields."""
    from pyspark.sql import functions as F

    from tickstats.operators import topic
    msgs = feed_jobs.capture_feed_topic(spark, small)
    records = msgs.select(
        "key", "value", F.lit("l2-ticks").alias("topic"), F.lit(0).alias("partition"),
        (F.col("frame_id") * 1000 + F.col("pos")).alias("offset"),
        F.timestamp_seconds(F.col("frame_id")).alias("timestamp"), F.lit(0).alias("timestampType"))
    decoded = {r["offset"]: r for r in topic.topic_to_ticks(records).collect()}
    bad = {r["offset"]: r["reason"] for r in topic.invalid_topic_records(records).collect()}
    sent = feed_jobs.capture_feed_ticks(spark, small).collect()
    assert len(decoded) + len(bad) == len(sent)
    for r in sent:
        f = r["line"].split(",")
        off = r["frame_id"] * 1000 + r["pos"]
        if off in decoded:
            d = decoded[off]
            assert (d["type"], d["product_id"], d["side"]) == tuple(f[:3])
            assert d["price"] == Decimal(f[3]) and d["size"] == Decimal(f[4])
        else:
            assert not (models.fits_18_8(f[3]) and models.fits_18_8(f[4]) and models.parse_time(f[5]))


def test_repeated_members_in_any_session(spark):
    """The message is made up for the test; its last product counts."""
    other = spark.newSession()
    other.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    text = '{"type": "l2update", "product_id": "A", "product_id": "B", "time": "", "changes": [["buy", "1", "2"]]}'
    frames = other.createDataFrame([(1, None, text)], "frame_id bigint, received_at timestamp, payload string")
    assert [(r.parsed, r.product_id) for r in feed.decode_frames(frames).collect()] == [(True, "B")]
    assert [r.product_id for r in book_frames(frames).collect()] == ["B"]
