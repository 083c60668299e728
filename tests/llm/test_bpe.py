import base64
import os
import random
import unicodedata
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from millrace.llm.bpe import SPLIT_PATTERN, Tokenizer, load_tokenizer
from millrace.llm.queries import VOCABULARY
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def assert_encodes_like_tiktoken(tokenizer: Tokenizer, ranks, texts: list[str]) -> None:
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_ids = tokenizer.encode_batch(pa.array(texts))
    assert token_ids.to_pylist() == [
        reference_encoding.encode_ordinary(text) for text in texts
    ]
    assert tokenizer.decode_batch(token_ids).to_pylist() == [
        text.encode() for text in texts
    ]


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR names no folder of vocabularies",
)
def test_token_ids_match_tiktoken_for_public_vocabulary():
    lines = (Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    rng = random.Random(0)
    assigned_chars = [
        chr(code_point)
        for code_point in range(0x20000)
        if unicodedata.category(chr(code_point)) not in ("Cn", "Cs")
    ]
    texts = [
        "",
        "It's  they'LL \n\n  we've\t\r\n <|endoftext|>  ",
        generate_prose(rng, 300),
        *(
            unit * count
            for unit in ("a", " ", "=-", "漢")
            for count in (2, 3, 5, 17, 511, 1024, 1025, 5000)
        ),
        "".join(rng.choices("etaoinshr", k=9000)),
        "".join(
            f"a{char}{char}1 {char}'s"
            for char in assigned_chars[:13_000] + assigned_chars[13_000::7]
        ),
    ]
    assert_encodes_like_tiktoken(load_tokenizer(VOCABULARY), ranks, texts)


def test_splitting_matches_tiktoken_for_first_four_unicode_planes():
    ranks = BYTE_RANKS | {b"'s": 256, b"  ": 257}
    chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = ["".join(f"{char}'s  " for char in batch) for batch in batched(chars, 64)]
    assert_encodes_like_tiktoken(Tokenizer(ranks), ranks, texts)


@pytest.mark.parametrize("seed", range(20))
def test_token_ids_match_tiktoken_for_random_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode()
        for _ in range(seed * 4)
    )
    ranks = BYTE_RANKS | {token: 300 + 2 * i for i, token in enumerate(tokens)}
    texts = [
        "".join(rng.choices("aaabbc ", k=200)),
        *("".join(rng.choices("aabc", k=size)) for size in (90, 1500)),
    ]
    assert_encodes_like_tiktoken(Tokenizer(ranks), ranks, texts)


def test_edge_case_documents_round_trip(spark):
    tokenizer = Tokenizer(BYTE_RANKS | {b"xx": 256, b"wo": 257, b"xxxx": 258})
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCS))
    decoded_df = docs_df.select(tokenizer.decode(tokenizer.encode(F.col("text"))))
    assert collect_rows(decoded_df) == [
        ((text or "").encode(),) for _, text in EDGE_CASE_DOCS
    ]
    assert (
        collect_rows(
            create_documents_df(spark, []).select(tokenizer.encode(F.col("text")))
        )
        == []
    )


def test_unknown_ids_decode_to_null(spark):
    token_ids_df = spark.createDataFrame(
        [([104, 105],), ([],), (None,), ([104, None],), ([999],), ([-2],)],
        "ids array<int>",
    )
    assert collect_rows(
        token_ids_df.select(Tokenizer(BYTE_RANKS).decode(F.col("ids")))
    ) == [(b"hi",), (b"",), *[(None,)] * 4]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})
