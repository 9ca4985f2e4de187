import pytest

from storeledger.plans import catalog, catalog_sql
from tests.oracle import compare

CASES = [
    (catalog.price_line_items, catalog_sql.PRICE_LINE_ITEMS_SQL),
    (catalog.basket_totals, catalog_sql.BASKET_TOTALS_SQL),
    (catalog.product_codes, catalog_sql.PRODUCT_CODES_SQL),
    (catalog.entity_codes, catalog_sql.ENTITY_CODES_SQL),
    (catalog.job_levels, catalog_sql.JOB_LEVELS_SQL),
    (catalog.salary_band_lookup, catalog_sql.SALARY_BAND_LOOKUP_SQL),
    (catalog.eligible_staff, catalog_sql.ELIGIBLE_STAFF_SQL),
    (catalog.department_product_pools, catalog_sql.DEPARTMENT_PRODUCT_POOLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert compare(job(spark, root), root, sql) == []
