from __future__ import annotations

import os

import pytest
from shoplake.plans.retail import retail_rows_from_table


def test_scan_csv_infers_or_takes_schema(spark, tmp_dir):
    from shoplake.sources.files import scan_csv
    path = os.path.join(tmp_dir, "plain")
    os.makedirs(path)
    for name, body in [("a.csv", "id,price\n1,2.5\n"), ("b.csv", "id,price\n2,\n")]:
        with open(os.path.join(path, name), "w") as fh:
            fh.write(body)
    inferred = scan_csv(spark, path)
    assert dict(inferred.dtypes) == {"id": "int", "price": "double"}
    assert sorted((r.id, r.price) for r in inferred.collect()) == [(1, 2.5), (2, None)]
    declared = scan_csv(spark, path, "id string, price double")
    assert dict(declared.dtypes) == {"id": "string", "price": "double"}


def test_store_names_for_reading_headers():
    from shoplake.sources.files import arrow_uri

    assert arrow_uri("s3a://bucket/a/b.csv") == "s3://bucket/a/b.csv"
    assert arrow_uri("dbfs:/landing/a.csv") == "file:///dbfs/landing/a.csv"
    assert arrow_uri("file:/landing/a.csv") == arrow_uri("/landing/a.csv") == "file:///landing/a.csv"
    assert arrow_uri("hdfs://host/a") == "hdfs://host/a"
