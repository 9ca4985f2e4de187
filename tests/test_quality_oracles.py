import pytest

from storeledger.plans import quality, quality_sql
from tests.oracle import compare

CASES = [
    (quality.orphan_sale_items, quality_sql.ORPHAN_SALE_ITEMS_SQL),
    (quality.sale_total_reconciliation, quality_sql.SALE_TOTAL_RECONCILIATION_SQL),
    (quality.duplicate_customers_by_email, quality_sql.DUPLICATE_CUSTOMERS_BY_EMAIL_SQL),
    (quality.primary_key_violations, quality_sql.PRIMARY_KEY_VIOLATIONS_SQL),
    (quality.not_null_violations, quality_sql.NOT_NULL_VIOLATIONS_SQL),
    (quality.foreign_key_violations, quality_sql.FOREIGN_KEY_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert compare(job(spark, root), root, sql) == []
