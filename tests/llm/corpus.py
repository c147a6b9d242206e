"""Helpers for building small test corpora. All text here is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from nextpick.llm.tables import SCHEMAS

SYLLABLES = {
    "en": "th er ing ed wh ly ou sh ble the".split(),
    "de": "sch ung keit ein ge ver ü ach tz lich".split(),
    "es": "ción ñ ado os ll mente ez ja ue rr".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "1234 !!!",
    "é" * 50_000,
    "\x00 😀 \u00a0 İß\r\n",
]


def words(count: int, seed: int, language: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int, language: str = "en") -> str:
    return " ".join(words(count, seed, language))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique placeholders."""
    tokens = text.split()
    for index in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def create_corpus_df(spark, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a corpus DataFrame coalesced to three partitions, padding short rows with nulls."""
    n_columns = SCHEMAS[table_name].count(",") + 1
    return spark.createDataFrame(
        [(*row, *[None] * (n_columns - len(row))) for row in rows], SCHEMAS[table_name]
    ).coalesce(3)


def documents(spark, texts: list[str | None]) -> DataFrame:
    return create_corpus_df(spark, "documents", list(enumerate(texts)))


def write_data_dir(spark, data_dir, table_name: str, rows: list[tuple]) -> str:
    create_corpus_df(spark, table_name, rows).write.parquet(
        f"{data_dir}/{table_name}.parquet"
    )
    return str(data_dir)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus some with error-prone names or types."""
    extra_columns = {
        name: lit("clutter") for name in (*column_names, "row", "key", "count", "a.b c")
    }
    return df.withColumns(extra_columns).withColumn(
        "tags", create_map(lit("a"), lit(1))
    )
