"""CSV parsing tests using synthetic lines, most of them deliberately malformed."""

from decimal import Decimal

from millrace.formats.csv_lines import parse_lines
from millrace.schemas import Table
from tests.support.tables import assert_same_rows, frame

PRICES_TABLE = Table("prices", "id bigint, price decimal(10,2), name string")
SKIPPED_LINES = ["", "  ", "# a comment"]
EXPECTED_ROWS_BY_LINE = {
    '1,2.50,"a ""b"", c\\"': (1, Decimal("2.50"), 'a "b", c\\', None),
    " +1 , -1.005 , x ": (1, Decimal("-1.01"), " x ", None),
    ',"",': (None, None, None, None),
    '1,1,"' + '""' * 50_000 + '"': (1, Decimal(1), '"' * 50_000, None),
    "id,price,name": (None, None, "name", "bad_number"),
    "9223372036854775808,1e2,x": (None, None, "x", "bad_number"),
    "1,99999999.995,x": (1, None, "x", "bad_number"),
    "1,2": (1, Decimal(2), None, "bad_field_count"),
    "1,2,x,y": (1, Decimal(2), "x", "bad_field_count"),
    '1,2,"open': (None, None, None, "bad_quoting"),
    '1,2,in"side': (None, None, None, "bad_quoting"),
    '1,2, "padded"': (None, None, None, "bad_quoting"),
}


def test_parse_lines_returns_fields_and_first_error(spark):
    parsed = parse_lines(
        frame(
            spark,
            "line_text string",
            [(line,) for line in [*SKIPPED_LINES, *EXPECTED_ROWS_BY_LINE]],
        ),
        PRICES_TABLE,
    )
    assert_same_rows(
        parsed, [(line, *fields) for line, fields in EXPECTED_ROWS_BY_LINE.items()]
    )
