"""Small test corpora. All text is synthetic, and the unusual strings are intentional edge cases."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

SYLLABLES = (
    "th",
    "er",
    "on",
    "an",
    "re",
    "he",
    "in",
    "ed",
    "nd",
    "ha",
    "at",
    "en",
    "es",
    "or",
    "ti",
    "ble",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "Two words",
    "it's  they'RE we'll ''s 12345 3.14 a1b2   \n  end ",
    "naïve café ΟΔΥΣΣΕΥΣ İstanbul ǅ ß Привет 你好，世界 한국어 가 🙂👍🏽",
    "no break   em   line\u0085next \x1c\x1f \x00 nul ​ ﻿ 　",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|",
    "new letters a࢏b ꟎ \U000323b0x \U00011de0",
    "aaaaaaaaaaaaaaaaaaaaaaa ababababababab !!!!!!!!!!!!!!! " + " " * 40 + "z",
    "#*$%&|<> tab\tvertical\vform\ffeed\r\nsame\nsame\n\n\nsame\r\n same",
]


def words(
    rng: random.Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(
    rng: random.Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(words(rng, count, syllables))


def make_edge_case_documents() -> list[Document]:
    """Return edge-case texts, a very long text and word, a duplicate row, a duplicate id, and null and extreme ids."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 80)
    long_word = "".join(words(rng, 1500))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, "\n".join(generate_text(rng, 50) for _ in range(2500))),
        (101, long_word),
        (102, duplicate_text),
        (102, duplicate_text),
        (102, generate_text(rng, 80)),
        (None, generate_text(rng, 80)),
        (None, None),
        (-(1 << 63), generate_text(rng, 60)),
        ((1 << 62) + 1, duplicate_text),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, plus constant string `extra_columns` for testing name collisions."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        {name: lit("extra") for name in extra_columns}
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect `df` into a multiset of tuples, converting list values to tuples."""
    rows = df.select(*(columns or df.columns)).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def run_duckdb_sql(sql: str, docs: DataFrame) -> pa.Table:
    with duckdb.connect() as conn:
        conn.from_arrow(docs.toArrow()).create("documents")
        return conn.sql(sql).to_arrow_table()
