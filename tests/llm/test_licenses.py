import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from millrace.llm.known_licenses import LICENSE_TEXTS
from millrace.llm.licenses import built_in_catalog, read_catalog, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.session import get_formatted_plan
from tests.support.tables import collect_rows

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def scan(spark, texts, catalog_df=None) -> list[tuple]:
    return [
        row[2:]
        for row in sorted(
            collect_rows(
                scan_licenses(create_documents_df(spark, enumerate(texts)), catalog_df)
            )
        )
    ]


def test_detects_known_licenses_across_formatting_and_spelling_variants(spark):
    # The copyright holders in these lines are fictional.
    transforms = [
        lambda text: text,
        lambda text: "Copyright (c) 2019-2024 Example Ltd.\r\nAll rights reserved.\r\n"
        + text.upper(),
        lambda text: textwrap.indent(
            "© 2020 A. N. Other\n\n" + textwrap.fill(text, 41, break_long_words=False),
            " * ",
        ),
        lambda text: text.replace("icense", "icence").replace("holder", "owner"),
        lambda text: text.replace('"', "”").replace(" and ", " & "),
    ]
    matches = scan(
        spark,
        [
            transform(text)
            for text in LICENSE_TEXTS.values()
            for transform in transforms
        ],
    )
    assert matches == [
        (license_id, [license_id]) for license_id in LICENSE_TEXTS for _ in transforms
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.exists(), reason="the system has no copies of the long licences"
)
def test_detects_long_licenses_by_digest(spark):
    files = {
        "Apache-2.0": "Apache-2.0",
        "GPL-2.0": "GPL-2",
        "GPL-3.0": "GPL-3",
        "MPL-2.0": "MPL-2.0",
    }
    texts = [
        (SYSTEM_LICENSES / filename).read_text().replace("[yyyy]", "2024").upper()
        for filename in files.values()
    ]
    assert scan(spark, texts) == [(license_id, [license_id]) for license_id in files]


def test_modified_license_text_does_not_match(spark):
    text = LICENSE_TEXTS["MIT"]
    modified_texts = [
        text.replace("without restriction", "with restriction"),
        text + "Not for resale.",
        text[:-40],
    ]
    assert scan(
        spark,
        [f"The MIT License (MIT)\nCopyright 2001 Someone\n{text}", *modified_texts],
    ) == [
        ("MIT", ["MIT"]),
        *[(None, [])] * 3,
    ]


def test_license_notices_match_only_whole_lines(spark):
    texts = [
        "Some prose.\nReleased under the MIT Licence.\nMore.\n// SPDX-License-Identifier: Apache-2.0",
        "Prose.\nCopyright 2024 Someone. Licensed under CC BY-NC 4.0.",
        "Prose.\nAll rights reserved.",
        "It is not released under the MIT License.",
    ]
    assert [licenses for _, licenses in scan(spark, texts)] == [
        ["Apache-2.0", "MIT"],
        ["CC-BY-NC-4.0"],
        ["LicenseRef-All-Rights-Reserved"],
        [],
    ]


def test_directory_catalog_resolves_duplicate_texts_to_first_license_id(
    spark, tmp_path
):
    for license_id, text in {
        "B-1.0": "Do as you\nplease.",
        "A-1.0": "DO AS YOU PLEASE",
        "Blank": "--",
    }.items():
        (tmp_path / f"{license_id}.txt").write_text(text)
    matches = scan(
        spark, ["do, as you please", "!"], read_catalog(spark, str(tmp_path))
    )
    assert matches == [("A-1.0", ["A-1.0"]), (None, [])]


def test_edge_case_documents_match_nothing_and_plan_has_no_python_udfs(spark):
    scanned_df = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCS))
    )
    rows = collect_rows(scanned_df)
    assert len(rows) == len(set(EDGE_CASE_DOCS)) and all(
        row[2:] == (None, []) for row in rows
    )
    assert (5, hashlib.sha256(b"the same row twice").hexdigest(), None, []) in rows
    assert {digest for doc_id, digest, *_ in rows if doc_id in (1, 2, 3)} == {
        hashlib.sha256().hexdigest()
    }
    assert not re.search("Python|Arrow|Pandas|RDD", get_formatted_plan(scanned_df))


def test_handles_empty_input_and_empty_catalog(spark):
    assert scan(spark, []) == []
    assert scan(spark, [LICENSE_TEXTS["MIT"]], built_in_catalog(spark).limit(0)) == [
        (None, [])
    ]
