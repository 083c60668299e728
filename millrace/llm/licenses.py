"""License detection by digest of canonicalized text. Only built-in Spark functions run on executors."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.frames import sha256_digest, text_or_empty
from millrace.llm.known_licenses import LICENSE_DIGESTS, SPELLING_VARIANTS, known_texts
from millrace.storage.scratch import materialize

# Matches a copyright line. A symbol or year must follow "copyright", so license lines that happen to start
# with "copyright notice" are preserved. A licensing statement on the same line is also preserved.
_COPYRIGHT_LINE = (
    r"(?md)^[^\p{L}\p{N}\n]{0,16}?"
    r"(?:copyright[ \t:]*+(?:\(c\)|©|[\d\[<{])|©|\(c\)[ \t]*+\d)"
    r".*?(?:$|\. (?=(?:this \w+ is )?(?:licen[cs]ed|released|distributed|available) under))"
)
_RIGHTS_RESERVED = "all rights reserved"


def build_digest_catalog(texts_df: DataFrame) -> DataFrame:
    """Build a catalog of ``license_id`` and canonical ``digest``, skipping texts that contain no words."""
    canonical_df = _canonicalize_text(texts_df.select("license_id", "text")).where(
        "entire != ''"
    )
    return canonical_df.select(
        "license_id", sha256_digest(F.col("entire")).alias("digest")
    )


def built_in_catalog(spark: SparkSession) -> DataFrame:
    """Return the catalog of common licenses, their standard headers and their one-line notices."""
    digests_df = _pairs(spark, LICENSE_DIGESTS.items()).select(
        "license_id", F.unhex("text").alias("digest")
    )
    return build_digest_catalog(_pairs(spark, known_texts())).unionByName(digests_df)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Build a catalog from a directory of text files named by license id, such as the SPDX license list."""
    license_id = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    files_df = spark.read.text(path, wholetext=True)
    return build_digest_catalog(
        files_df.select(license_id.alias("license_id"), F.col("value").alias("text"))
    )


def scan_licenses(
    docs: DataFrame,
    catalog: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Match each document's full text and individual lines against the digests in ``catalog``.

    Both sides are canonicalized to ignore case, punctuation, line wrapping, copyright lines and spelling variants.
    Any other difference prevents a match, so a modified license is never reported as the original.

    Returns one row per document: ``doc_id``, ``canonical_sha256``, ``text_license`` (the license matching the full
    text, or null) and ``licenses`` (the full-text match if there is one, otherwise the sorted line-level matches).
    If several licenses share a canonical text, the alphabetically first id is used.

    Null, empty and wordless texts never match. Rows are deduplicated by id (including null) and canonical text.
    Other columns are ignored, and empty input returns no rows. Texts are never shuffled. The catalog digests are
    materialized first so that Spark decides whether to broadcast them based on their actual size.
    """
    catalog = built_in_catalog(docs.sparkSession) if catalog is None else catalog
    lookup_df = materialize(
        catalog.groupBy("digest").agg(F.min("license_id").alias("id"))
    )

    canonical_df = _canonicalize_text(
        docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    )
    hashed_df = canonical_df.select(
        "doc_id", "lines", sha256_digest(F.col("entire")).alias("own")
    )
    line_digests = F.transform(
        F.split("lines", "\n"), lambda line: sha256_digest(F.trim(line))
    )
    digests_df = hashed_df.select(
        "doc_id",
        "own",
        F.posexplode(F.concat(F.array("own"), line_digests)).alias("line", "digest"),
    )
    joined_df = digests_df.join(lookup_df, "digest", "left").where(
        "line = 0 OR id IS NOT NULL"
    )
    text_license = F.min(F.when(F.col("line") == 0, F.col("id")))
    return joined_df.groupBy(
        "doc_id", F.lower(F.hex("own")).alias("canonical_sha256")
    ).agg(
        text_license.alias("text_license"),
        F.when(text_license.isNull(), F.array_sort(F.collect_set("id")))
        .otherwise(F.array(text_license))
        .alias("licenses"),
    )


def _pairs(spark: SparkSession, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Build ``(license_id, text)`` rows from a literal to avoid the Python worker that ``createDataFrame`` starts."""
    exploded_pairs = F.explode(
        F.from_json(F.lit(json.dumps(list(pairs))), "array<array<string>>")
    )
    return (
        spark.range(1, numPartitions=1)
        .select(exploded_pairs)
        .selectExpr("col[0] AS license_id", "col[1] AS text")
    )


def _canonicalize_text(df: DataFrame) -> DataFrame:
    """Replace ``text`` with two canonical forms: ``lines`` (space-padded lines) and ``entire`` (a single line)."""
    words = F.regexp_replace(F.lower(text_or_empty("text")), r"\r\n?", "\n")
    words = _replace(F.regexp_replace(words, _COPYRIGHT_LINE, ""), "&", " and ")
    words = F.concat(F.lit(" "), _replace(words, "\n", " \n "), F.lit(" "))
    # Skip single spaces, which account for most word separators and need no replacement.
    words = F.regexp_replace(
        words, r"[^\p{L}\p{N}\n](?:(?<! )|(?=[^\p{L}\p{N}\n]))[^\p{L}\p{N}\n]*+", " "
    )

    words_col = F.col("words")
    normalized = reduce(
        lambda acc, pair: _replace(acc, f" {pair[0]} ", f" {pair[1]} "),
        SPELLING_VARIANTS.items(),
        words_col,
    )
    lines = F.when(
        words_col.rlike(f" (?:{'|'.join(SPELLING_VARIANTS)}) "), normalized
    ).otherwise(words_col)
    full_text = F.trim(_replace(F.col("lines"), "\n ", ""))
    # A leading "all rights reserved" is part of the copyright line, but on its own it is a notice and is kept.
    full_text = F.regexp_replace(full_text, f"^{_RIGHTS_RESERVED} ", "")
    return (
        df.withColumn("words", words)
        .withColumn("lines", lines)
        .withColumn("entire", full_text)
        .drop("text", "words")
    )


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
