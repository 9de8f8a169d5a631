"""Both interfaces of the retail report give the same answers."""

from kestrel.plans.retail_report import retail_report


def test_interfaces_agree(spark, odd):
    rows = retail_report(spark, odd).collect()
    by = {}
    for r in rows:
        by.setdefault(r.interface, set()).add((r.question, r.rank, r.key, round(r.value, 6)))
    assert by["dataframe"] == by["sql"]
    assert {q for q, *_ in by["sql"]} >= {"top_products_by_count", "stock_shortfall", "lowest_revenue_area"}
