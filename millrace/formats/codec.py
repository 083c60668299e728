"""Shared interface and helpers for serializing rows to key/value messages and deserializing them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.schemas import SchemaError, Topic


class Codec(Protocol):
    def encode(self, df: DataFrame, topic: Topic) -> DataFrame:
        """Replace the topic's columns, which must have their declared types, with ``msg_key`` and ``msg_value``."""

    def decode(self, messages: DataFrame, *topics: Topic) -> DataFrame:
        """Add ``key`` and ``value`` struct columns containing the declared fields of all ``topics``.

        A struct is null if its payload is null or malformed. A field is null if it is missing from
        an otherwise valid payload or does not match its declared type.
        """


def extract_topic_rows(
    decoded_df: DataFrame, topic: Topic, *envelope_cols: str
) -> DataFrame:
    """Return typed rows for the decoded messages that have a valid value and a valid or null key.

    ``envelope_cols`` lists the message columns to keep in addition to the topic's columns.
    """
    is_valid = F.col("value").isNotNull() & (
        F.col("key").isNotNull() | F.col("msg_key").isNull()
    )
    fields = (
        f"key.{name}" if name in topic.message_key else f"value.{name}"
        for name in topic.columns
    )
    return decoded_df.where(is_valid).select(*envelope_cols, *fields)


def merge_field_types(schemas: Iterable[Mapping[str, str]]) -> dict[str, str]:
    """Merge the field types of several topics so that their messages can be decoded in one pass."""
    merged: dict[str, str] = {}
    for field_types in schemas:
        for name, dtype in field_types.items():
            if merged.setdefault(name, dtype) != dtype:
                raise SchemaError(
                    f"{name} is declared both as {merged[name]} and as {dtype}"
                )
    return merged
