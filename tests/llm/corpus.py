"""Builders for small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.building import make_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "a b id score signals spans start length piece offset sequence_id cell row rank members digest "
    "tokens words label goes n_rows class_id n_tokens content payload original norm band file"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "One.",
    "nul\x00 and  two spaces\n\n<|endoftext|> <s> ▁x y",
    "Ünï 日本語のテキスト 😀😀 it's",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text from a vocabulary large enough that different seeds share no phrases."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu re sa ti vo we zu an el or un".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text: str, positions, prefix: str = "x") -> str:
    """Replace the word at each given position with `prefix` followed by that position."""
    positions = set(positions)
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a duplicate row and a null ID."""
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000), generate_text(2, 40)]
    return [
        *enumerate(texts),
        (len(texts) - 1, texts[-1]),
        (None, generate_text(3, 20)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def make_documents_df(spark, rows) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test name collisions."""
    return with_conflicting_columns(
        make_df(spark, "doc_id BIGINT, text STRING", list(rows)).repartition(3)
    )
