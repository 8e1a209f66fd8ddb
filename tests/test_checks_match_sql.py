"""Quality checks and profiles match their reference SQL on the test tables."""

from __future__ import annotations

import pytest

from strata import jobs
from strata.plans import checks
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = [(name, getattr(jobs, name), sql) for name, sql in checks.CHECK_SQL.items()]
CASES += [(name, getattr(jobs, name), sql) for name, sql in checks.PROFILE_SQL.items()]
CASES += [
    ("silver_quality_report", jobs.silver_quality_report, checks.SILVER_QUALITY_REPORT_SQL),
    ("check_gold_referential_integrity", jobs.check_gold_referential_integrity,
     checks.GOLD_REFERENTIAL_INTEGRITY_SQL),
    ("check_dim_customer_unique", jobs.check_dim_customer_unique, checks.DIM_CUSTOMER_UNIQUE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_check_matches_sql(spark, name, job, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_for(folder), sql)


def test_sales_amount_repairs_sorted(spark):
    rows = jobs.sales_amount_repairs(spark, data_dir("odd")).collect()
    keys = [(r.sls_sales is not None, r.sls_sales or 0, r.sls_quantity is not None, r.sls_quantity or 0,
             r.sls_price is not None, r.sls_price or 0) for r in rows]
    assert keys == sorted(keys)
