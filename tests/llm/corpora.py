"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df, collect_sorted_rows

Document = tuple[int | None, str | None]

# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "key row kind block shard spans start end score label fingerprint first length offset item "
    "ids failures kept n_words trained tie item_id toxic a.b"
).split()

_SYLLABLES = "ka lo mi ne su ta ri vo ze pu é ñi ßa 語".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def make_random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_word_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = make_random_text(rng, 1)
    return " ".join(words)


def make_edge_case_corpus(seed: int = 1) -> list[Document]:
    """Build a corpus of unique texts, exact and near duplicates, shared passages and edge cases."""
    rng = random.Random(seed)
    originals = [make_random_text(rng, rng.randint(5, 300)) for _ in range(40)]
    shared_passage = make_random_text(rng, 60)
    near_duplicate_base = make_random_text(rng, 400)
    texts = [
        *originals,
        *rng.choices(originals, k=6),
        *(
            apply_word_edits(rng, near_duplicate_base, rng.randint(0, 3))
            for _ in range(25)
        ),
        *(
            f"{make_random_text(rng, 20)}\n{shared_passage} {make_random_text(rng, 9)}"
            for _ in range(12)
        ),
        shared_passage.replace(" ", " \t\r\n"),
        shared_passage.upper(),
        "\n".join([make_random_text(rng, 12)] * 9),
        make_random_text(rng, 60_000),
        *(None, "", " \n\x0b\x0c", "one", "Two words", "no break here 😀\x00", None),
        *("a " * 300, "a" * 5000, "a" * 70, "ab" * 200, "x y " * 18, "x y " * 19),
    ]
    rng.shuffle(texts)
    doc_ids = rng.sample(range(-50, 5000), len(texts))
    duplicate_row = (7001, make_random_text(rng, 50))
    return [
        *zip(doc_ids, texts),
        *(
            duplicate_row,
            duplicate_row,
            (7001, make_random_text(rng, 50)),
            (2**63 - 1, near_duplicate_base),
            (-(2**63), shared_passage),
        ),
        *((None, near_duplicate_base), (None, make_random_text(rng, 40)), (None, None)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned documents DataFrame with extra columns that could cause name collisions."""
    docs_df = make_df(spark, "doc_id long, text string", rows).repartition(partitions)
    return docs_df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_same_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match exactly, including duplicate counts, in any order."""
    actual_counts = Counter(collect_sorted_rows(result))
    expected_counts = Counter(map(tuple, expected))
    assert (actual_counts - expected_counts, expected_counts - actual_counts) == (
        Counter(),
        Counter(),
    )
