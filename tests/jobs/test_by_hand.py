"""Query results checked against hand-computed values for a tiny synthetic shop dataset with boundary-case rows."""

from decimal import Decimal

import pytest

from millrace import shop
from millrace.catalog import CATALOG
from tests.support.expectations import await_case, run_ahead
from tests.support.tables import assert_same_rows, at, write_tables

TWO, THREE = Decimal(2), Decimal(3)
TAX_RATES = (Decimal("0.05"), Decimal("0.10"))
KITE_ATTRIBUTES = ("Kite", None, 3, 4)
NULL_FIELDS = (None, None, None)

TABLES = {
    # Cart 2 undoes an add after 59 seconds, and cart 3's removal comes before its add.
    shop.ITEM_ADDED: [
        *[(1, 10, at(0)), (1, 10, at(1)), (1, 11, at(2))],
        *[(2, 10, at(3)), (2, 11, at(4)), (2, 12, at(6))],
        *[(None, 10, at(7)), (3, 10, at(1900))],
    ],
    shop.ITEM_REMOVED: [(1, 10, at(10)), (2, 12, at(65)), (3, 10, at(1899))],
    # Item 10 is resent once and then repriced.
    shop.ALL_ITEMS: [
        (1, 10, TWO, *KITE_ATTRIBUTES, at(1)),
        (2, 10, TWO, *KITE_ATTRIBUTES, at(2)),
        (3, 10, THREE, *KITE_ATTRIBUTES, at(3)),
    ],
    # The first message is exactly one minute from both brand messages; the second is 1s outside the join interval.
    shop.UNENRICHED_ITEMS: [
        (1, 10, TWO, *KITE_ATTRIBUTES, at(60)),
        (2, 10, TWO, *KITE_ATTRIBUTES, at(181)),
    ],
    shop.BRANDS: [(1, 3, "Breeze", at(0)), (2, 3, "Gale", at(120))],
    shop.TAX_STATUS: [(1, 4, *TAX_RATES, at(0))],
    # User u switches browsers and back, then has inactivity gaps of 600s and 601s. User v's pageview arrives late.
    shop.PAGEVIEWS: [
        ("/a", "u", "X", at(0), at(1)),
        ("/a", "u", "Y", at(0.5), at(2)),
        ("/b", "u", "X", at(0.9), at(6)),
        ("/b", "u", "X", at(10), at(11)),
        (None, "v", "X", at(2), at(12)),
        ("/a", "u", "X", at(610), at(611)),
        ("/a", "u", "X", at(1211), at(1212)),
    ],
}

EXPECTED_RESULTS = {
    "items_per_cart": [(1, 3), (2, 3), (3, 1), (None, 1)],
    "cart_changelog": [
        (1, 10, 1, "+I", 1, at(0)),
        (1, 10, 2, "-U", 1, at(1)),
        (1, 10, 2, "+U", 2, at(1)),
        (1, 10, 3, "-U", 2, at(10)),
        (1, 10, 3, "+U", 1, at(10)),
        (1, 11, 1, "+I", 1, at(2)),
        (2, 10, 1, "+I", 1, at(3)),
        (2, 11, 1, "+I", 1, at(4)),
        (2, 12, 1, "+I", 1, at(6)),
        (2, 12, 2, "-D", 1, at(65)),
        (None, 10, 1, "+I", 1, at(7)),
    ],
    "cart_unbacked_removals": [(3, 10, 1, at(1899), 1, 0)],
    "cart_quick_undo": [(2, 12, at(6), at(65))],
    "abandoned_carts": [(1, at(10), 2, 2), (2, at(65), 2, 2)],
    "cart_item_pairs": [(10, 11, 2, 2, 2, 1.0)],
    "item_demand": [(10, 2, 2, 1), (11, 2, 2, 1)],
    "cart_activity_windows": [
        *[(1, at(0), 3, 0, 3), (1, at(10), 0, 1, -1)],
        *[(2, at(0), 2, 0, 2), (2, at(5), 1, 0, 1), (2, at(65), 0, 1, -1)],
        *[(3, at(1895), 0, 1, -1), (3, at(1900), 1, 0, 1)],
        (None, at(5), 1, 0, 1),
    ],
    "cart_totals": [
        (1, 2, 1, THREE, Decimal("3.45")),
        (2, 2, 1, THREE, Decimal("3.45")),
    ],
    "cart_adds_priced": [
        *[
            (1, 10, at(0), None, None, THREE),
            (1, 10, at(1), 1, TWO, THREE),
            (1, 11, at(2), *NULL_FIELDS),
        ],
        *[
            (2, 10, at(3), 3, THREE, THREE),
            (2, 11, at(4), *NULL_FIELDS),
            (2, 12, at(6), *NULL_FIELDS),
        ],
        *[(None, 10, at(7), 3, THREE, THREE), (3, 10, at(1900), 3, THREE, THREE)],
    ],
    "item_price_history": [(10, 1, TWO, at(1), at(3)), (10, 2, THREE, at(3), None)],
    "items_changelog": [
        (1, "+I", 10, TWO, *KITE_ATTRIBUTES, at(1)),
        (3, "-U", 10, TWO, *KITE_ATTRIBUTES, at(3)),
        (3, "+U", 10, THREE, *KITE_ATTRIBUTES, at(3)),
    ],
    "items_brand_interval_join": [
        (1, 1, 10, 3, "Breeze", at(60), at(0)),
        (1, 2, 10, 3, "Gale", at(60), at(120)),
    ],
    "enriched_items_outer": [
        (1, 1, 1, 10, TWO, "Breeze", *TAX_RATES, "matched"),
        (1, 2, 1, 10, TWO, "Gale", *TAX_RATES, "matched"),
        (2, None, None, 10, TWO, *NULL_FIELDS, "neither"),
    ],
    "enriched_items_as_of": [
        (1, 10, TWO, "Kite", None, "Breeze", *TAX_RATES, 1, 1),
        (2, 10, TWO, "Kite", None, "Gale", *TAX_RATES, 2, 1),
    ],
    "browser_switch_stream": [("u", "X", "Y", at(0), at(0.5))],
    "browser_runs": [
        ("u", 1, "X", at(0), at(0), 1, "Y"),
        ("u", 2, "Y", at(0.5), at(0.5), 1, "X"),
        ("u", 3, "X", at(0.9), at(1211), 4, None),
        ("v", 1, "X", at(2), at(2), 1, None),
    ],
    "pageview_sessions": [
        ("u", at(0), at(610), 5, 2),
        ("u", at(1211), at(1211), 1, 1),
        ("v", at(2), at(2), 1, 1),
    ],
    "pageviews_hop_count": [
        *[(at(-5), 2), (at(0), 3), (at(5), 2), (at(10), 1)],
        *[(at(605), 1), (at(610), 1), (at(1205), 1), (at(1210), 1)],
    ],
    "pageviews_cumulate_count": [
        *[(at(0), at(5), 2), (at(0), at(10), 3), (at(0), at(15), 4)],
        *[(at(600), at(615), 1), (at(1200), at(1215), 1)],
    ],
    "pageviews_cumulate_by_start": [(at(0), 9), (at(600), 1), (at(1200), 1)],
    "late_pageviews": [(None, "v", "X", at(2), at(12), at(5), 3000)],
    "pageviews_closed_windows": [
        *[(at(0), at(1), 3, 0), (at(2), at(3), 0, 1), (at(10), at(11), 1, 0)],
        *[(at(610), at(611), 1, 0), (at(1211), at(1212), 1, 0)],
    ],
    "user_rolling_rate": [
        *[
            ("u", at(0), 1, 1),
            ("u", at(0.5), 2, 2),
            ("u", at(0.9), 3, 2),
            ("u", at(10), 4, 2),
        ],
        *[("u", at(610), 1, 1), ("u", at(1211), 1, 1), ("v", at(2), 1, 1)],
    ],
    "top_urls_per_window": [
        (at(0), 1, "/a", 2),
        (at(0), 2, "/b", 2),
        (at(600), 1, "/a", 1),
        (at(1200), 1, "/a", 1),
    ],
}


@pytest.fixture(scope="module")
def compared_results(request, spark, tmp_path_factory):
    input_dir = write_tables(tmp_path_factory.mktemp("tiny"), TABLES)

    def run_and_compare(name: str) -> None:
        assert_same_rows(
            CATALOG[name].query(spark, str(input_dir)), EXPECTED_RESULTS[name]
        )

    with run_ahead(request, run_and_compare) as runs:
        yield runs


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(compared_results, name):
    await_case(compared_results, name=name)
