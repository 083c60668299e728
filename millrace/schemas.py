"""Declared schemas. Sources apply them on read and sinks enforce them on write."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


class SchemaError(ValueError):
    """Raised when data does not match the declared schema of its destination."""


@dataclass(frozen=True)
class Table:
    """A named, flat schema. ``key`` lists the primary key columns, if any."""

    name: str
    ddl: str
    key: tuple[str, ...] = ()

    @classmethod
    def declared(cls, name: str, ddl: str) -> Table:
        """Create a table definition from any column DDL that Spark SQL accepts, normalizing the type names."""
        fields = DataType.fromDDL(ddl)
        return cls(
            name,
            ", ".join(
                f"{field.name} {field.dataType.simpleString()}" for field in fields
            ),
        )

    @classmethod
    def like(cls, name: str, df: DataFrame) -> Table:
        """Create a table definition from the schema of ``df``."""
        table = cls(name, ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes))
        if list(table.types.items()) != df.dtypes:
            raise SchemaError(
                f"{name} needs flat columns with plain, distinct names, not {table.ddl}"
            )
        return table

    @cached_property
    def types(self) -> dict[str, str]:
        """Mapping of column name to SQL type, in declared order."""
        return dict(re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", self.ddl))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns from ``df`` by name, like ``INSERT INTO table (columns)``.

        Extra columns are dropped. Integers are widened and numeric values are rounded to a declared decimal type;
        any other type mismatch or missing column raises :class:`SchemaError`.
        """
        actual_types = dict(df.dtypes)
        errors = [
            f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in self.types.items()
            if column not in actual_types
            or not _is_assignable(actual_types[column], expected_type)
        ]
        if errors:
            raise SchemaError(f"rows do not fit {self.name}: " + "; ".join(errors))
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so that Catalyst can prune joins and unions with it."""
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.types.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")


def _is_assignable(source_type: str, target_type: str) -> bool:
    if source_type in (target_type, "void"):
        return True
    if target_type.startswith("decimal"):
        return source_type in (
            *_INTEGER_TYPES,
            "float",
            "double",
        ) or source_type.startswith("decimal")
    return (
        target_type in _INTEGER_TYPES
        and source_type in _INTEGER_TYPES[: _INTEGER_TYPES.index(target_type)]
    )


@dataclass(frozen=True, kw_only=True)
class Topic(Table):
    """A table serialized as keyed messages. It is append-only: a repeated message key adds a new row.

    The ``message_key`` columns are serialized in the key and excluded from the value. ``schema_ids`` holds
    the registry IDs of the Avro key and value schemas.
    """

    message_key: tuple[str, ...]
    schema_ids: tuple[int, int]
    partitions: int = 3

    @property
    def key_types(self) -> dict[str, str]:
        return {name: self.types[name] for name in self.message_key}

    @property
    def value_types(self) -> dict[str, str]:
        return {
            name: dtype
            for name, dtype in self.types.items()
            if name not in self.message_key
        }
