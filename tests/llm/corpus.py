"""Small test corpora. All texts, including any secrets they contain, are synthetic."""

import random
import re
from collections.abc import Iterable

from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "size n_words kept score spans ids shard slot key place plan draw node count verdict threshold "
    "epochs text_hash first part toxic _salt _part"
)

# Boundary cases for the character classes that the operators distinguish.
EDGE_CASE_FRAGMENTS = [
    *"abAZstrelvmd019'#|=:.\\ \n\t\r\x00\x1c\x7f\x85\xa0  ﻿é٣Ⅷ中́\U0001f600",
    *("  ", "'s", "'ll", "'re", " the", "<|endoftext|>"),
]
EDGE_CASE_TEXTS = strategies.lists(
    strategies.lists(strategies.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map(
        "".join
    ),
    min_size=1,
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` random words, twelve per line."""
    rng = random.Random(seed)
    syllables = "an ber co dil é for gu hat in jo ka lu men no pra ri".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    return "".join(
        word + (" " if n % 12 else ".\n") for n, word in enumerate(words, 1)
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "en", "web", 1),
    (1, generate_text(1, 60), "en", "web", 1),
    (2, generate_text(1, 60), "en", "books", None),
    (3, None, None, None, None),
    (4, "", "", "", 0),
    (5, " \n\t", "de", "web", 3),
    (6, generate_text(6, 200_000), "fr", "web", 0),
    (7, "x" * 30_000 + "=" * 30_000, "en", "code", 0),
    (
        8,
        f'{generate_text(8, 30)} \U0001f600 password = "hunter2hunter2" \x00',
        None,
        "code",
        0,
    ),
    (9, generate_text(9, 40), "en", None, 0),
    (9, generate_text(10, 40), "en", None, 0),
    (None, generate_text(11, 40), "en", "books", 0),
    (None, generate_text(9, 40), "en", "books", 0),
    (None, None, None, None, None),
    (-(2**63), "Two words", "en", "Web", 9),
]


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Create a documents DataFrame from tuples, which may omit trailing columns."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = [
        name for name in CONFLICTING_COLUMNS.split() if name not in df.columns
    ]
    return df.withColumns({name: F.lit("theirs") for name in missing_columns})


def assert_preserves_columns(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    values_df = result_df.select(
        F.array_distinct(F.array(*CONFLICTING_COLUMNS.split()))
    ).distinct()
    assert [values for (values,) in values_df.collect()] == [["theirs"]]
