"""Small synthetic corpora and text helpers for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from obsync.llm.joins import BROADCAST_BYTES_KEY

# Simulate a corpus so large that no table that scales with it can be broadcast.
NO_BROADCAST_CONF = {
    BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ÄB äb KK \x00 \x1c 字😀",
    "x" * 70_000,
    " ".join(f"w{n % 5000}" for n in range(60_000)),
]

# Two words crafted to have the same 64-bit hash.
COLLIDING_WORDS = "aaaaaaaakbe1a1!a", "yduvrsly[#@]4[@f"

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "row key keys salt salts size range offset count cut lines dropped line row_id kept score digest".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows`` with extra columns that expose name collisions and quoting bugs in operators."""
    return spark.createDataFrame(list(rows), schema).withColumns(
        dict.fromkeys([*_CONFLICTING_COLUMNS, "a.b"], lit("extra"))
    )


def prose(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def terms_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
