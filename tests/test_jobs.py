from __future__ import annotations

import json
import os

import pytest

from shoplake.operators.quality import QualityGateError
from shoplake.plans import cleaning, serving
from shoplake.sources import tables

EVENTS = [
    # Made-up landed events: a repeated id (later copy kept), a crawler, a bad type and a NULL country.
    {"event_id": "e1", "user_id": "u1", "session_id": "s1", "event_type": "view", "product_id": "p1",
     "qty": 1, "price": 5.0, "country": "US", "channel": "paid", "event_ts": "2026-03-01 10:00:00",
     "user_agent": "Mozilla"},
    {"event_id": "e1", "user_id": "u1", "session_id": "s1", "event_type": "view", "product_id": "p1",
     "qty": 1, "price": 5.0, "country": "US", "channel": "paid", "event_ts": "2026-03-01 10:05:00",
     "user_agent": "Mozilla"},
    {"event_id": "e2", "user_id": "u1", "session_id": "s1", "event_type": "purchase", "product_id": "p2",
     "qty": 2, "price": 7.5, "channel": "paid", "event_ts": "2026-03-01 10:06:00", "user_agent": "Mozilla"},
    {"event_id": "e3", "user_id": "u2", "session_id": "s2", "event_type": "view", "product_id": "p1",
     "qty": 1, "price": 5.0, "country": "CA", "channel": "email", "event_ts": "2026-03-01 11:00:00",
     "user_agent": "ExampleBot/1.0"},
    {"event_id": "e4", "user_id": "u3", "session_id": "s3", "event_type": "checkout", "product_id": "p1",
     "qty": 1, "price": 5.0, "country": "CA", "event_ts": "2026-03-01 12:00:00", "user_agent": "Mozilla"},
]


def _write_lines(path: str, rows: list[dict]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        for r in rows:
            fh.write(json.dumps(r) + "\n")


def _catalog(path: str, rows: list[dict]) -> str:
    with open(path, "w") as fh:
        json.dump(rows, fh, indent=2)
    return path


def test_cleaning_then_curation(spark, tmp_dir):
    _write_lines(os.path.join(tmp_dir, "landing", "h01", "part.jsonl"), EVENTS)
    res = cleaning.run_cleaning(spark, os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "clean"),
                                os.path.join(tmp_dir, "quarantine"))
    assert res.profile["rows"] == 5 and res.profile["country_nulls"] == 1
    clean = {r.event_id: r for r in res.clean.collect()}
    assert set(clean) == {"e1", "e2"} and str(clean["e1"].event_ts).endswith("10:05:00")
    assert clean["e2"].country == "UNKNOWN"
    assert sorted(r.event_id for r in res.quarantine.collect()) == ["e3", "e4"]

    good = _catalog(os.path.join(tmp_dir, "catalog.json"),
                    [{"product_id": "p1", "category": "toys", "brand": "A"}, {"product_id": "p2", "category": "food"}])
    out = cleaning.run_curation(spark, os.path.join(tmp_dir, "clean"), good, os.path.join(tmp_dir, "curated"),
                                os.path.join(tmp_dir, "serving"))
    assert out.gate == {"rows": 2, "null_country": 0, "duplicate_event_ids": 0}
    rev = {r.event_id: (r.category, r.brand, r.revenue) for r in out.curated.collect()}
    assert rev == {"e1": ("toys", "A", 0.0), "e2": ("food", None, 15.0)}
    assert out.product_performance.count() == 1
    assert os.path.exists(os.path.join(tmp_dir, "serving", "session_features"))

    repeated = _catalog(os.path.join(tmp_dir, "catalog2.json"),
                        [{"product_id": "p1", "category": "toys"}, {"product_id": "p1", "category": "games"}])
    doubled = cleaning.run_curation(spark, os.path.join(tmp_dir, "clean"), repeated,
                                    os.path.join(tmp_dir, "curated2"), os.path.join(tmp_dir, "serving2"))
    assert doubled.gate == {"rows": 3, "null_country": 0, "duplicate_event_ids": 1}

    res.clean.unionByName(res.clean).write.parquet(os.path.join(tmp_dir, "unclean"))
    with pytest.raises(QualityGateError):
        cleaning.run_curation(spark, os.path.join(tmp_dir, "unclean"), good, os.path.join(tmp_dir, "curated3"),
                              os.path.join(tmp_dir, "serving3"))
    assert not os.path.exists(os.path.join(tmp_dir, "curated3"))


def test_serving_views_job_equals_dataframe_version(spark, sf_small, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    tables.site_events(spark, sf_small).write.json(landing)
    catalog = tables.product_catalog(spark, sf_small)
    got = serving.serving_views_job(spark, landing, catalog, os.path.join(tmp_dir, "daily"),
                                    os.path.join(tmp_dir, "totals"))
    want = serving.kpi_daily_from_tables(spark, sf_small)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    totals = spark.read.parquet(os.path.join(tmp_dir, "totals")).first()
    assert totals.total_sessions == sum(r.sessions for r in want.collect())
