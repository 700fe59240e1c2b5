from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from shoplake.sources import orders as order_source
from shoplake.streaming import clickstream, orders
from shoplake.streaming.redeliveries import orders_once, run_redeliveries
from shoplake.streaming.sessions import run_session_windows


def _land(root: str, name: str, rows: list[dict], order: int) -> None:
    os.makedirs(root, exist_ok=True)
    path = os.path.join(root, name)
    with open(path, "w") as fh:
        for r in rows:
            fh.write(json.dumps(r) + "\n")
    os.utime(path, (1_700_000_000 + order, 1_700_000_000 + order))


def _event(ts: str, agent: str = "Mozilla", channel: str | None = "paid") -> dict:
    row = {"event_id": f"e-{ts}", "user_id": "u", "session_id": "s", "event_type": "view",
           "event_ts": f"2026-03-01 {ts}", "user_agent": agent}
    if channel is not None:
        row["channel"] = channel
    return row


def test_watermark_three_runs_on_one_checkpoint(spark, tmp_dir):
    land, out, ck = (os.path.join(tmp_dir, n) for n in ("land", "out", "ck"))
    _land(land, "a.json", [_event("10:01:00"), _event("10:09:00"), _event("10:16:00")], 1)
    first = {str(r.window_start)[11:16]: r.events for r in clickstream.run_channel_counts(spark, land, out, ck).collect()}
    assert first == {"10:00": 2}
    _land(land, "b.json", [_event("10:02:00"), _event("10:10:00")], 2)
    second = {str(r.window_start)[11:16]: r.events for r in clickstream.run_channel_counts(spark, land, out, ck).collect()}
    assert second == {"10:00": 2}
    _land(land, "c.json", [_event("10:25:00")], 3)
    third = {str(r.window_start)[11:16]: r.events for r in clickstream.run_channel_counts(spark, land, out, ck).collect()}
    assert third == {"10:00": 2, "10:10": 2}


def test_clean_stream_processes_each_file_once(spark, tmp_dir):
    land, out, ck = (os.path.join(tmp_dir, n) for n in ("land", "out", "ck"))
    # Made-up events: one crawler row, one row without channel, one unparseable time.
    _land(land, "a.json", [_event("10:00:00"), _event("10:01:00", agent="Googlebot"),
                           _event("10:02:00", channel=None)], 1)
    assert clickstream.run_clean_stream(spark, land, out, ck).count() == 2
    _land(land, "b.json", [{**_event("10:03:00"), "event_ts": "not-a-time"}], 2)
    rows = clickstream.run_clean_stream(spark, land, out, ck).collect()
    assert len(rows) == 3
    assert {r.channel for r in rows} == {"paid", "UNKNOWN"}
    assert all(r.is_bot is False for r in rows)
    assert sum(r.event_ts is None and r.event_date is None for r in rows) == 1


def _topic_files(spark, root: str, messages: list[tuple], order: int) -> None:
    df = spark.createDataFrame(
        [(None if v is None else bytearray(v.encode()), "orders", p, o, ts) for v, p, o, ts in messages],
        "value binary, topic string, partition int, offset long, timestamp string") \
        .select(F.lit(None).cast("binary").alias("key"), "value", "topic", "partition", "offset",
                F.to_timestamp("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))
    path = os.path.join(root, f"part-{order}")
    df.coalesce(1).write.parquet(path)
    for d, _, fs in os.walk(path):
        for f in fs:
            os.utime(os.path.join(d, f), (1_700_000_000 + order, 1_700_000_000 + order))


def _order(oid: str, t: str, price=10.0, qty=2, country="US") -> str:
    return json.dumps({"order_id": oid, "product_id": "p", "country": country, "price": price,
                       "quantity": qty, "event_time": f"2026-03-01T{t}"})


def test_snapshot_resumes_without_double_counting(spark, tmp_dir):
    topic, snap, ck = (os.path.join(tmp_dir, n) for n in ("topic", "snap", "ck"))
    _topic_files(spark, topic, [(_order("a", "10:00:05"), 0, 0, "2026-03-01 10:00:06"),
                                (_order("b", "10:00:30", country="CA"), 0, 1, "2026-03-01 10:00:31")], 1)
    agg = orders.revenue_by_country(orders.ingest_orders(order_source.topic_copy_stream(spark, topic + "/*")))
    orders.snapshot_sink(agg, snap, ck).awaitTermination()
    assert {r.country: (r.revenue_total, r.orders_total) for r in orders.read_snapshot(spark, snap).collect()} == \
        {"US": (20.0, 1), "CA": (20.0, 1)}
    # A redelivery (same message, new offset), a late order and a message without country.
    _topic_files(spark, topic, [(_order("a", "10:00:05"), 0, 2, "2026-03-01 10:05:00"),
                                (_order("c", "09:00:00", price=1.25, qty=4), 0, 3, "2026-03-01 10:05:01"),
                                (json.dumps({"order_id": "d", "price": 1.0, "quantity": 1,
                                             "event_time": "2026-03-01T10:00:00"}), 0, 4, "2026-03-01 10:05:02")], 2)
    agg = orders.revenue_by_country(orders.ingest_orders(order_source.topic_copy_stream(spark, topic + "/*")))
    orders.snapshot_sink(agg, snap, ck).awaitTermination()
    assert {r.country: (r.revenue_total, r.orders_total) for r in orders.read_snapshot(spark, snap).collect()} == \
        {"US": (45.0, 3), "CA": (20.0, 1)}


def test_decode_takes_only_the_declared_json_types(spark):
    # Made-up payloads: each field once with another JSON type, a tiny and a huge price.
    base = {"order_id": "a", "product_id": "p", "country": "US", "price": 0.004, "quantity": 3,
            "event_time": "2026-03-01T10:00:00"}
    odd = [{}, {"order_id": 5}, {"country": {"code": "US"}}, {"price": "NaN"}, {"quantity": "2"}, {"price": 1e17}]
    msgs = spark.createDataFrame([(bytearray(json.dumps(base | o).encode()), "t", 0, i, None)
                                  for i, o in enumerate(odd)],
                                 "value binary, topic string, partition int, offset long, timestamp timestamp")
    decoded = order_source.decode_orders(msgs)
    out = {r.kafka_offset: r for r in decoded.collect()}
    assert out[0].order_id == "a" and out[0].price == 0.004 and out[0].quantity == 3
    assert out[1].order_id is None and out[2].country is None and out[3].price is None and out[4].quantity is None
    revenues = sorted(r.revenue for r in order_source.order_rows(decoded).collect())
    assert revenues == [0.012, 0.012, 3e17]
    assert orders.revenue_by_country(order_source.order_rows(decoded)).first().orders_total == 3


def test_decode_keeps_good_fields(spark):
    # Made-up payloads: a quoted quantity, a space-separated time, truncated JSON and a tombstone.
    values = [_order("a", "10:00:00").replace('"quantity": 2', '"quantity": "2"'),
              _order("b", "10:00:00").replace("T10", " 10"), '{"order_id": "c", "pri', None]
    msgs = spark.createDataFrame([(None if v is None else bytearray(v.encode()), "t", 0, i, None)
                                  for i, v in enumerate(values)],
                                 "value binary, topic string, partition int, offset long, timestamp timestamp")
    out = {r.kafka_offset: r for r in order_source.decode_orders(msgs).collect()}
    assert out[0].order_id == "a" and out[0].quantity is None and out[0].event_ts is not None
    assert out[1].quantity == 2 and out[1].event_ts is None
    assert out[2].order_id is None and out[3].order_id is None
    assert order_source.order_rows(order_source.decode_orders(msgs)).count() == 0


def test_late_rows_are_judged_against_the_current_watermark(spark, tmp_dir):
    # Made-up files, one per micro-batch: the third holds a row whose window the second closed,
    # and a row behind the watermark whose window is still open.
    land = os.path.join(tmp_dir, "land")
    for i, times in enumerate([["10:00:00"], ["10:30:00"], ["10:05:00", "10:27:00"], ["10:31:00"]]):
        _land(land, f"f{i}.json", [_event(t) for t in times], i)

    def counts(frame) -> dict:
        return {str(r.window_start)[11:16]: r.events for r in frame.collect()}

    strict = clickstream.run_channel_counts(spark, land, os.path.join(tmp_dir, "o1"), os.path.join(tmp_dir, "c1"))
    assert counts(strict) == {"10:00": 1}


def test_row_behind_watermark_in_open_window_counts(spark, tmp_dir):
    land = os.path.join(tmp_dir, "land")
    for i, times in enumerate([["10:00:00"], ["10:29:00"], ["10:24:00", "10:31:00"], ["10:50:00"]]):
        _land(land, f"f{i}.json", [_event(t) for t in times], i)
    out = clickstream.run_channel_counts(spark, land, os.path.join(tmp_dir, "o"), os.path.join(tmp_dir, "c"))
    assert {str(r.window_start)[11:16]: r.events for r in out.collect()} == {"10:00": 1, "10:20": 2, "10:30": 1}


def _visits(frame) -> dict:
    return {(r.user_id, str(r.session_start)[11:]): (str(r.session_end)[11:], r.events, r.supplied_sessions, r.same_as_supplied)
            for r in frame.collect()}


def test_sessions_do_not_depend_on_arrival(spark, tmp_dir):
    # Made-up visits: u pauses exactly 30 minutes, then one second longer; v's two visits carry one session id.
    events = [_event(t) | {"session_id": s} for t, s in [("10:00:00", "a"), ("10:30:00", "a"), ("11:00:01", "b"), ("11:05:00", None)]]
    events += [_event(t) | {"user_id": "v", "session_id": "c"} for t in ("08:00:00", "09:00:00")]
    events += [_event("12:00:00") | {"user_id": "w", "session_id": s} for s in "de"]
    events += [_event("07:00:00") | {"user_id": "x", "session_id": "f"}] * 2
    wanted = {("u", "10:00:00"): ("10:30:00", 2, 1, True), ("u", "11:00:01"): ("11:05:00", 2, 1, False),
              ("v", "08:00:00"): ("08:00:00", 1, 1, False), ("v", "09:00:00"): ("09:00:00", 1, 1, False),
              ("w", "12:00:00"): ("12:00:00", 2, 2, False), ("x", "07:00:00"): ("07:00:00", 2, 1, True)}
    for turn, order in enumerate((events, events[::-1], events[1::2] + events[::2])):
        land, snap, out, ck = (os.path.join(tmp_dir, f"{n}{turn}") for n in ("land", "snap", "out", "ck"))
        half = len(order) // 2
        _land(land, "a.json", order[:half], 1)
        run_session_windows(spark, land, snap, out, ck, state_partitions=2)
        _land(land, "b.json", order[half:-1], 2)
        _land(land, "c.json", order[-1:], 3)
        assert _visits(run_session_windows(spark, land, snap, out, ck, files_per_batch=1)) == wanted
        assert _visits(run_session_windows(spark, land, snap, out, ck)) == wanted


def test_late_row_merges_two_sessions(spark, tmp_dir):
    land, snap, out, ck = (os.path.join(tmp_dir, n) for n in ("land", "snap", "out", "ck"))
    _land(land, "a.json", [_event("10:00:00"), _event("10:50:00")], 1)
    assert len(_visits(run_session_windows(spark, land, snap, out, ck))) == 2
    _land(land, "b.json", [_event("10:25:00")], 2)
    assert _visits(run_session_windows(spark, land, snap, out, ck)) == {("u", "10:00:00"): ("10:50:00", 3, 1, True)}


def test_redeliveries_count_once(spark, tmp_dir):
    topic, snap, once, ck = (os.path.join(tmp_dir, n) for n in ("topic", "snap", "once", "ck"))

    def counts() -> dict:
        found = run_redeliveries(order_source.topic_copy_stream(spark, topic + "/*"), snap, once, ck, state_partitions=2)
        return {r.country: (r.deliveries, r.revenue_delivered, r.orders, r.revenue_once) for r in found.collect()}

    # Made-up messages: a comes three times, also after a restart; b again with another payload; c without an id, twice.
    a, c = _order("a", "10:00:00"), _order("c", "09:00:00", country="CA").replace('"c"', "null")
    _topic_files(spark, topic, [(a, 0, 0, "2026-03-01 10:00:06"), (_order("b", "10:00:00"), 0, 1, "2026-03-01 10:00:07"),
                                (a, 1, 0, "2026-03-01 10:01:00"), (c, 0, 2, "2026-03-01 10:01:01")], 1)
    assert counts() == {"US": (3, 60.0, 2, 40.0), "CA": (1, 20.0, 1, 20.0)}
    _topic_files(spark, topic, [(a, 0, 3, "2026-03-01 10:10:05"), (_order("b", "10:00:00", qty=3), 0, 4, "2026-03-01 10:02:07"),
                                (c, 0, 5, "2026-03-01 10:11:00")], 2)
    assert counts() == {"US": (5, 110.0, 3, 70.0), "CA": (2, 40.0, 1, 20.0)}
    assert counts() == {"US": (5, 110.0, 3, 70.0), "CA": (2, 40.0, 1, 20.0)}


def test_payloads_are_forgotten(spark, tmp_dir):
    """State shrinks once the watermark has passed an order."""
    topic, once, ck = (os.path.join(tmp_dir, n) for n in ("topic", "once", "ck"))
    for hour in range(3):  # made-up orders, an hour apart
        _topic_files(spark, topic, [(_order(f"o{hour}{i}", "10:00:00"), 0, hour * 10 + i, f"2026-03-01 1{hour}:00:0{i}")
                                    for i in range(9)], hour)
        stream = orders_once(order_source.topic_copy_stream(spark, topic + "/*"))
        query = clickstream.start_append(stream, once, ck, state_partitions=2)
        query.awaitTermination()
        held = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
        assert held[-1] <= 9
    assert spark.read.parquet(once).count() == 27


def test_versions_go_on_from_the_highest(spark, tmp_dir):
    """A clock that is behind, or a new checkpoint, never hides the newest totals."""
    topic, snap = os.path.join(tmp_dir, "topic"), os.path.join(tmp_dir, "snap")
    spark.range(1).write.parquet(f"{snap}/version-{9 * 10 ** 18:020d}")
    _topic_files(spark, topic, [(_order("a", "10:00:05"), 0, 0, "2026-03-01 10:00:06")], 1)
    totals = orders.revenue_by_country(orders.ingest_orders(order_source.topic_copy_stream(spark, topic + "/*")))
    assert orders.run_snapshot(totals, snap, os.path.join(tmp_dir, "ck")).first().orders_total == 1
