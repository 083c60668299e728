"""Test each corpus query on the sample tables against independently computed expected results."""

import base64
import hashlib
import html
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from millrace.llm import queries
from millrace.llm.bpe import SPLIT_PATTERN
from millrace.plans import get_reference_sql
from tests.llm.test_simhash import (
    find_connected_components,
    find_pairs_within_distance,
    compute_reference_simhash,
)
from tests.support.tables import assert_same_rows, collect_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root) -> Path:
    if not (data_root / request.param).exists():
        pytest.skip(f"there are no {request.param} tables")
    return data_root / request.param


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_parquet_rows(folder, "documents")
    }


def read_parquet_rows(folder: Path, table_name: str) -> list[dict]:
    return pq.read_table(folder / f"{table_name}.parquet").to_pylist()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_detects_license_notices(spark, folder, texts):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    licenses_by_doc = {
        row.doc_id: row.licenses
        for row in queries.document_licenses(spark, str(folder)).collect()
    }
    assert licenses_by_doc.keys() == texts.keys()
    for line, license_id in notices.items():
        expected = {
            doc_id for doc_id, text in texts.items() if line in text.split("\n")
        }
        assert expected and expected == {
            doc_id
            for doc_id, licenses in licenses_by_doc.items()
            if license_id in licenses
        }


def test_packing_preserves_word_counts(spark, folder, texts):
    token_counts = (
        queries.packed_batches(spark, str(folder)).groupBy("doc_id").sum("n_tokens")
    )
    assert_same_rows(
        token_counts,
        [(doc_id, len(text.encode().split())) for doc_id, text in texts.items()],
    )


def test_near_duplicates_match_brute_force(spark, folder, texts):
    fingerprints = {
        doc_id: compute_reference_simhash(text) for doc_id, text in texts.items()
    }
    min_id_by_code = {
        code: doc_id for doc_id, code in sorted(fingerprints.items(), reverse=True)
    }
    components = find_connected_components(
        min_id_by_code, find_pairs_within_distance(min_id_by_code, 4)
    )
    expected = [
        (doc_id, f"{code % 2**64:016x}", min(map(min_id_by_code.get, components[code])))
        for doc_id, code in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_components(spark, str(folder)), expected)


def test_nearest_neighbours_have_exact_distances_and_meet_target_recall(spark, folder):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_parquet_rows(folder, "embeddings")
        if row["embedding"]
    }
    actual = collect_rows(queries.nearest_neighbours(spark, str(folder)))
    ground_truth = set()
    for query_id in (vec_id for vec_id in vectors if vec_id % 100 == 0):
        nearest = sorted(
            vectors.keys() - {query_id},
            key=lambda neighbour_id: np.linalg.norm(
                vectors[neighbour_id] - vectors[query_id]
            ),
        )
        ground_truth |= {(query_id, neighbour_id) for neighbour_id in nearest[:10]}
    assert len(actual) == len(ground_truth)
    assert all(
        score == pytest.approx(np.linalg.norm(vectors[a] - vectors[b]), rel=1e-12)
        for a, _, b, score in actual
    )
    assert len(
        ground_truth
        & {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in actual}
    ) >= 0.9 * len(ground_truth)


@pytest.mark.parametrize(
    ("query", "target", "accuracy"),
    [
        (queries.toxicity_scores, queries.TOXIC, 0.94),
        (queries.quality_scores, queries.QUALITY, 0.97),
    ],
)
def test_classifiers_score_all_documents_and_meet_held_out_accuracy(
    spark, folder, texts, query, target, accuracy
):
    predictions = {row.doc_id: row for row in query(spark, str(folder)).collect()}
    assert predictions.keys() == texts.keys()
    for doc_id, row in predictions.items():
        assert row.held_out == (
            zlib.crc32(str(doc_id).encode()) % target.folds == target.held_fold
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = [
        (predictions[row["doc_id"]], row[target.column])
        for row in read_parquet_rows(folder, "labels")
    ]
    assert (
        np.mean(
            [
                row.predicted == label
                for row, label in labels
                if row.held_out and label is not None
            ]
        )
        >= accuracy
    )


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR names no folder of vocabularies",
)
def test_token_digests_match_tiktoken(spark, folder, texts):
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / queries.VOCABULARY)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encode = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    token_ids = {doc_id: encode(text) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            len(token_ids[doc_id]),
            sha256(",".join(map(str, token_ids[doc_id]))),
            sha256(text),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.token_round_trips(spark, str(folder)), expected)


def test_main_texts_match_article_element_blocks(spark, folder):
    expected = []
    for page in read_parquet_rows(folder, "pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.main_texts(spark, str(folder)), expected)


def test_shards_are_balanced_and_colocate_duplicate_texts(spark, folder, texts):
    rows = queries.balanced_shards(spark, str(folder)).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    loads = Counter()
    for row in rows:
        loads[row.shard] += row.size
    assert sorted(loads) == list(range(8)) and max(loads.values()) <= 1.001 * min(
        loads.values()
    )


def test_exact_duplicates_match_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder / 'documents.parquet'}'"
        )
        expected = connection.sql(
            get_reference_sql(queries.exact_duplicates)
        ).fetchall()
    assert_same_rows(queries.exact_duplicates(spark, str(folder)), expected)
