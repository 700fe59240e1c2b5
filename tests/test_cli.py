from __future__ import annotations

import os

import pytest

from shoplake.__main__ import _parser


def test_every_job_parses():
    p = _parser()
    assert p.parse_args(["kpi-daily", "--tables", "/w", "--out", "/o"]).job == "kpi-daily"
    with pytest.raises(SystemExit):
        p.parse_args(["kpi-daily", "--tables", "/w"])


def test_kpi_daily_job_writes_table(spark, sf_small, tmp_dir):
    from shoplake.__main__ import main
    from shoplake.plans import serving

    out = os.path.join(tmp_dir, "kpi")
    assert main(["kpi-daily", "--tables", sf_small, "--out", out], spark=spark) == 0
    got = spark.read.parquet(out)
    want = serving.kpi_daily_from_tables(spark, sf_small)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_channel_counts_job(spark, tmp_dir):
    import json

    from shoplake.__main__ import main

    land = os.path.join(tmp_dir, "land")
    os.makedirs(land)
    # Made-up landed events, one file per micro-batch.
    for i, t in enumerate(["10:01:00", "10:09:00", "10:30:00"]):
        path = os.path.join(land, f"f{i}.json")
        with open(path, "w") as fh:
            fh.write(json.dumps({"event_id": f"e{i}", "channel": "paid", "event_ts": f"2026-03-01 {t}",
                                 "user_agent": "Mozilla"}) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out = os.path.join(tmp_dir, "counts")
    assert main(["channel-counts", "--landing", land, "--out", out,
                 "--checkpoint", os.path.join(tmp_dir, "ck")], spark=spark) == 0
    rows = spark.read.parquet(out).collect()
    assert [(str(r.window_start)[11:16], r.channel, r.events) for r in rows] == [("10:00", "paid", 2)]


def test_model_jobs_share_their_tables(spark, sf_small, tmp_dir):
    from shoplake.__main__ import main
    from shoplake.plans import sessions

    dataset, model, scored, report, groups = (os.path.join(tmp_dir, n) for n in ("data", "model", "scored", "report", "groups"))
    sessions.dataset_from_tables(spark, sf_small).write.parquet(dataset)
    assert main(["train", "--dataset", dataset, "--model", model, "--scored", scored], spark=spark) == 0
    assert main(["score-report", "--scored", scored, "--out", report], spark=spark) == 0
    assert main(["clusters", "--dataset", dataset, "--out", groups], spark=spark) == 0
    row = spark.read.option("header", True).csv(report).first()
    assert int(row.rows) == spark.read.parquet(scored).count() == spark.read.parquet(groups).count() > 0


@pytest.mark.parametrize("job", ["kpi-restatements", "recommend", "frequent-paths", "demand-forecast", "customer-values", "attribution"])
def test_shop_jobs_write_their_table(spark, data_root, tmp_dir, job):
    from shoplake.__main__ import main

    out = os.path.join(tmp_dir, "out")
    assert main([job, "--tables", os.path.join(data_root, "odd"), "--out", out], spark=spark) == 0
    assert not spark.read.parquet(out).isEmpty()


def test_card_rings_job(spark, tmp_dir):
    from shoplake.__main__ import main

    txns, out = (os.path.join(tmp_dir, n) for n in ("txns", "rings"))
    # Made-up transactions of two customers on one device.
    spark.createDataFrame([("a", "1", "d", 1), ("b", "1", "d", 0)], "customer_id string, txn_id string, device string, label_is_fraud int"
                          ).write.parquet(txns)
    assert main(["card-rings", "--txns", txns, "--out", out], spark=spark) == 0
    assert {r.ring_id for r in spark.read.parquet(out).collect()} == {"a"}
