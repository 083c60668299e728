"""Near-duplicate detection using 64-bit SimHash fingerprints of word shingles."""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import map_chunks
from millrace.llm.frames import deduplicate_selected, text_or_empty
from millrace.llm.pigeonhole import spanning_edges
from millrace.operators.graph import connected_components
from millrace.operators.keyed import lookup_join
from millrace.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
# Long texts are tokenized in 1 MiB chunks, each extended to the end of its last word.
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,1048576}\S*")


def fingerprint(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    The text is split on ASCII whitespace and A to Z are lowercased. Each shingle of ``shingle_words`` consecutive words
    is joined with spaces and hashed with XXH64. An output bit is set if it is set in more than half of the hashes.
    A shorter text is treated as a single shingle. Null text or text with no words returns zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [_simhash(content, shingle_words) for content in texts.to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return map_chunks(
        text_or_empty(text).cast("binary"), compute_fingerprints, "bigint"
    )


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`fingerprint` and ``component_id``, the smallest id among its near duplicates.

    Fingerprints within Hamming distance ``max_distance`` are linked and grouped into connected components.
    The search is exact. Each distinct fingerprint is searched once, however many documents share it.

    Duplicate rows are preserved. Rows with null ids are matched as usual, but ``component_id`` is null only if
    every id in the component is null. Other columns are ignored, and empty input returns no rows.
    """
    members = _with_representatives(docs, key, text, shingle_words, max_distance)
    return members.select(
        "member.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicates` component, choosing the smallest id and preserving all columns."""
    representatives = (
        _with_representatives(docs, key, text, shingle_words, max_distance)
        .where("member = leader")
        .select("leader")
    )
    return deduplicate_selected(
        docs, _document_key(key, text), representatives, preference=F.isnull(text)
    )


def _document_key(key: str, text: str) -> Column:
    """Build a sort key that orders rows by id, nulls last, with a hash of the text as the tiebreaker."""
    return F.struct(
        F.isnull(key).alias("unnamed"),
        F.col(key).alias("doc_id"),
        F.xxhash64(text_or_empty(text)).alias("tie"),
    )


def _with_representatives(
    docs: DataFrame, key: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key as ``member``, its ``fingerprint``, and the smallest key in its component as ``leader``."""
    members = materialize(
        docs.select(
            _document_key(key, text).alias("member"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    fingerprints = materialize(
        members.groupBy("fingerprint").agg(F.min("member").alias("first"))
    )
    edges = materialize(
        spanning_edges(
            fingerprints.select(F.col("fingerprint").alias("code")), max_distance
        )
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = fingerprints.join(components, "fingerprint", "left").withColumn(
        "root", F.coalesce("component", "fingerprint")
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    representative_lookup = lookup_join(
        with_roots.select("fingerprint", "root"), representatives, ["root"]
    ).drop("root")
    return lookup_join(members, representative_lookup, ["fingerprint"])


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words = (
            words[max(0, len(words) - shingle_words + 1) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if num_shingles:
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
        )
    return xxhash.xxh64_intdigest(b" ".join(words), _SEED) if words else 0
