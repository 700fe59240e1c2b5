from __future__ import annotations

import pytest

from shoplake.plans import recommend as plans
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_also_viewed_matches_reference_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got, want = plans.also_viewed_products(spark, root).toPandas(), duck(root, plans.ALSO_VIEWED_PRODUCTS_SQL)
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want)
