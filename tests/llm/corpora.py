"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_hash row_key row kept rank node label key start length score bucket".split()
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, "one"),
    (904, "Ünï cödé 😀 text\x00with a NUL, long enough to hold fifty bytes\x00\x00"),
    (905, "a row that was delivered twice, and is long enough to hold fifty bytes"),
    (905, "a row that was delivered twice, and is long enough to hold fifty bytes"),
    (906, "two rows with one id: this is the first of their texts"),
    (906, "and here stands quite another text under the very same id"),
    (None, "a row that was delivered twice, and is long enough to hold fifty bytes"),
    (None, "a text that has no id at all, and no copy anywhere in the corpus"),
]


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    """Generate ``num_words`` random words of one to four syllables each."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, insertions or deletions."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, plus columns with conflicting names."""
    documents_df = spark.createDataFrame(
        rows, "doc_id bigint, text string"
    ).repartition(partitions)
    return add_conflicting_columns(documents_df)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns to expose name collisions."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders document ids with nulls last."""
    return doc_id is None, doc_id or 0
