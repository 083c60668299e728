from decimal import Decimal

import pytest

from millrace.schemas import SchemaError, Table
from tests.support.tables import collect_rows

PRICES_TABLE = Table("prices", "id bigint, price decimal(10,2), name string")


def test_conform_selects_columns_by_name_and_casts_numeric_types(spark):
    df = PRICES_TABLE.conform(
        spark.sql("SELECT 'kite' AS name, 1 AS computed, 19.999 AS price, 7 AS id")
    )
    assert df.dtypes == list(PRICES_TABLE.types.items())
    assert collect_rows(df) == [(7, Decimal("20.00"), "kite")]


def test_conform_reports_all_schema_mismatches(spark):
    with pytest.raises(
        SchemaError, match="id is string, expected bigint; name is missing"
    ):
        PRICES_TABLE.conform(spark.sql("SELECT '7' AS id, 1 AS price"))


def test_conform_rejects_integer_narrowing(spark):
    with pytest.raises(SchemaError):
        Table("ranks", "rank_no int").conform(spark.sql("SELECT 1L AS rank_no"))


@pytest.mark.parametrize("columns", ["1 + 1", "1 AS a, 2 AS a", "array(1) AS a"])
def test_table_requires_flat_schema_with_valid_unique_column_names(spark, columns):
    with pytest.raises(SchemaError):
        Table.like("result", spark.sql(f"SELECT {columns}"))
