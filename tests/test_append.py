"""An append recognises stored addresses by their exact points and continues keys."""
from parcelhouse.operators.components import connected_components
from parcelhouse.plans import storage
from parcelhouse.plans.staging import staged_sales
from parcelhouse.plans.warehouse import build_warehouse, stage_all
from parcelhouse.sources.raw import RawTables
from tests.helpers import sales_rows


def _at(longitude, **more):
    return {"town": "Avon", "address": "1 MAIN ST", "location": f"POINT ({longitude} 41.5)", "date_recorded": "01/02/2020", **more}


def test_points_that_round_alike_neither_merge_nor_repeat_sales(spark, sf001, tmp_path):
    raw = RawTables(spark, sf001)
    sales = sales_rows(spark, [_at("-72.12345611"), _at("-72.12345612"), _at("-72.12345611"), _at("-72.5")])
    staged = stage_all(raw) | {"sales": staged_sales(sales.filter("src_seq <= 2"))}
    root = str(tmp_path / "warehouse")
    storage.write_warehouse(build_warehouse(raw, staged=staged), root)
    totals = {r.table_name: r.total_rows for r in storage.append_sales(spark, root, sales.filter("src_seq > 2")).collect()}
    assert totals["fact_real_estate_transaction"] == 4
    assert totals["dim_address"] == 3


def test_append_to_an_empty_warehouse_starts_at_zero(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    storage.create_warehouse(spark, root)
    storage.append_sales(spark, root, sales_rows(spark, [_at("-72.1"), _at("-72.2")]))
    ids = storage.read_warehouse(spark, root)["fact_real_estate_transaction"].select("transaction_id").collect()
    assert sorted(r.transaction_id for r in ids) == [0, 1]


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(400).selectExpr("id AS node", "explode(array(id, id + 1)) AS key")
    found = connected_components(edges).collect()
    assert len(found) == 400 and {r.component for r in found} == {0}
