"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.compare import collect_rows

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = [
    *"key row place order score kept keep_id size tokens words spans lines n_tokens".split(),
    "odd.`name`",
]


def random_text(seed: int, n_words: int) -> str:
    """Generate random lowercase words. Different seeds share words only by chance."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty texts, duplicate rows and IDs, and long duplicate texts."""
    long_text = random_text(900, 60_000)
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (None, None),
        (None, random_text(903, 20)),
        (904, random_text(904, 20)),
        (904, random_text(904, 20)),
        (905, random_text(905, 20)),
        (905, random_text(906, 20)),
        (907, long_text),
        (908, long_text),
        (909, long_text + " end"),
        (910, "Ünï 😀 \x00    "),
        (None, random_text(904, 20)),
    ]


def with_clashing_columns(frame: DataFrame) -> DataFrame:
    return frame.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def assert_rows_preserved(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match exactly and the `with_clashing_columns` columns are unchanged."""
    assert result.columns == ["doc_id", "text", *CLASHING_NAMES]
    assert Counter(collect_rows(result)) == Counter(
        (*row, *CLASHING_NAMES) for row in expected
    )


def id_sort_key(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id
