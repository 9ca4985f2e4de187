import pytest

from storeledger.plans import sales, sales_sql
from tests.oracle import compare

CASES = [
    (sales.sales_duplicate_merge, sales_sql.SALES_DUPLICATE_MERGE_SQL),
    (sales.items_per_sale, sales_sql.ITEMS_PER_SALE_SQL),
    (sales.duplicate_key_stats, sales_sql.DUPLICATE_KEY_STATS_SQL),
    (sales.metrics_daily, sales_sql.METRICS_DAILY_SQL),
    (sales.metrics_department, sales_sql.METRICS_DEPARTMENT_SQL),
    (sales.metrics_product, sales_sql.METRICS_PRODUCT_SQL),
    (sales.sales_line_detail, sales_sql.SALES_LINE_DETAIL_SQL),
    (sales.customer_master_merge, sales_sql.CUSTOMER_MASTER_MERGE_SQL),
    (sales.product_recommendations, sales_sql.PRODUCT_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert compare(job(spark, root), root, sql) == []
