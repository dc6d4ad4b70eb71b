"""Sales without a usable geocode are placed by their house or street."""
from parcelhouse.plans.geocodes import missing_geocode_fill
from parcelhouse.plans.staging import staged_sales
from tests.helpers import sales_rows


def _sale(address, point=None, town="Avon"):
    return {"town": town, "address": address, "location": point and f"POINT ({point[0]} {point[1]})"}


def _placed(spark, rows):
    return {r.src_seq: (r.longitude, r.latitude, r.point_source) for r in missing_geocode_fill(staged_sales(sales_rows(spark, rows))).collect()}


def test_sales_take_the_point_of_their_house_or_street(spark):
    rows = [  # made up for the test
        _sale("10 MAIN ST", (-72.0, 41.0)),
        _sale("10 Main St Unit 4", (-74.0, 43.0)),
        _sale(" 10  main st #7"),
        _sale("5000 MAIN ST", (-72.0, 41.0)),
        _sale("2505 MAIN ST"),
        _sale("9 MAIN ST APT 2"),
        _sale("9000 MAIN ST", (-200, 41.0)),
        _sale("MAIN ST"),
        _sale("12 UNIT 3", (-72.0, 41.0)),
        _sale("12 UNIT 3"),
        _sale("10 MAIN ST", town="***Unknown***"),
        _sale("10 MAIN ST", town="Bethel"),
        _sale(None, (-72.5, 41.5)),
        _sale("OLD MILL", (-72.6, 41.6)),
        _sale("OLD MILL UNIT 1"),
        _sale("3 OLD MILL"),
    ]
    placed = _placed(spark, rows)
    nowhere = (None, None, "none")
    assert placed == {
        1: (-72.0, 41.0, "own"), 2: (-74.0, 43.0, "own"), 3: (-73.0, 42.0, "house"), 4: (-72.0, 41.0, "own"),
        5: (-72.5, 41.5, "street"), 6: (-73.0, 42.0, "street"), 7: (-72.0, 41.0, "street"), 8: nowhere, 9: (-72.0, 41.0, "own"),
        10: nowhere, 11: nowhere, 12: nowhere, 13: (-72.5, 41.5, "own"), 14: (-72.6, 41.6, "own"), 15: (-72.6, 41.6, "house"), 16: nowhere,
    }
    again = _placed(spark, [*rows, rows[0], rows[1], rows[1]])
    assert {k: v for k, v in again.items() if k <= len(rows)} == placed
