"""Synthetic test text and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadcast.llm.tasks import create_local_df

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en es or nt ea ti st".split(),
    "south": "ción ña ue os ll rr ja ez do ga bo í ó mi ra co".split(),
    "east": "ща жи зо ку ды бя мо ле пру сто вы ню".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    " three\nshort\twords ",
    "1234 !?",
    "it's  they'll\n\n  x'y  z  　 é́ ÄÖÜ İ \0 😀😀 漢字",
    "<s> </s> <unk> <0x41> a<|endoftext|>b <|endoftext|>",
    "a" * 5000,
    "ab " * 3000,
    " " * 45 + "indented" + " " * 15,
]

# Characters that Unicode normalization removes, decomposes or composes.
NORMALIZATION_CHARS = [
    *"\x01\r\xa0\u200d\u0301\u0302\u0323aeDZ\u030c\uff21\uff76\uff9e\u2460\ufb01\xbd\u1112\u1161\u11ab"
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row size shard slot node bucket score rank start length offset box host digest place lot others a.b".split()


def prose(seed: int, n_words: int = 60, language: str = "north") -> str:
    """Generate seeded random words with punctuation."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns to expose name collisions."""
    conflicting_cols = [lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        create_local_df(spark, list(rows), schema)
        .select("*", *conflicting_cols)
        .coalesce(3)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` using :func:`table`."""
    return table(spark, rows, "doc_id long, text string")


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs to ``texts`` and the edge-case texts, then append a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[1], (2, prose(-2)), (None, prose(-3))]
