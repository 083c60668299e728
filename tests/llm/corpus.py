"""Small test corpora. All text is synthetic, including the toxic and low-quality samples."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.tables import frame

INSULTS = ("nincompoop", "blockhead", "dimwit", "halfbrain")
_SYLLABLES = "an be co da el fi go ha in ju ka lo mi no op ra se ti un ve".split()

# Covers null, empty and blank text, a duplicate row, a duplicate ID, a null ID, non-Latin scripts and very long text.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One"),
    (5, "The same row twice."),
    (5, "The same row twice."),
    (5, "Another text under that id, long enough for a shingle."),
    (None, "A text without an id, long enough for a shingle."),
    (-7, "Ünïcödé ΚΕΦΑΛΑΙΑ 漢字 🙂 nul\x00byte"),
    (8, " ".join(f"word{i % 5003}" for i in range(150_000))),
    (9, "x" * 200_000),
]
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "bucket component_id count digest fingerprint host id keep_id label lines score shard size slot statistics "
    "vector words _group _identity _part _place _start"
).split()


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return " ".join(
        " ".join(generate_word() for _ in range(rng.randint(4, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )


def make_toxic_text(rng: random.Random, text: str) -> str:
    words = text.split()
    words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_low_quality_text(rng: random.Random, text: str) -> str:
    words = text.split()
    return rng.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            "$$$ ".join(words),
            " ".join(word for word in words[:6] for _ in range(len(words) // 6 + 2)),
        ]
    )


def generate_labelled_corpus(num_docs: int) -> list[tuple[int, str, int, int]]:
    """Generate (doc_id, text, quality, toxic) rows. One in six is toxic and one in seven is low quality."""
    rng, rows = random.Random(0), []
    for doc_id in range(num_docs):
        text = generate_prose(rng, rng.randint(3, 12))
        is_toxic = doc_id % 6 == 0
        is_high_quality = doc_id % 7 != 0
        text = text if is_high_quality else make_low_quality_text(rng, text)
        rows.append(
            (
                doc_id,
                make_toxic_text(rng, text) if is_toxic else text,
                int(is_high_quality),
                int(is_toxic),
            )
        )
    return rows
