"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

_SYLLABLES = ("ka", "lo", "mi", "tré", "su", "on", "ba", "ße", "vi", "ño", "pe", "dur")

# Column names that collide with those the operators use internally.
COLLIDING_COLUMNS = (
    "doc_key",
    "text_key",
    "row",
    "_shard",
    "_doc",
    "spans",
    "size",
    "length",
    "runs",
)


def generate_words(
    seed: int, count: int, syllables: tuple[str, ...] = _SYLLABLES
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(
    seed: int, n_words: int, syllables: tuple[str, ...] = _SYLLABLES
) -> str:
    return " ".join(generate_words(seed, n_words, syllables))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[], [words[i]] * 2, generate_words(rng.randrange(9), 1)]
        )
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "word"),
    (9005, "😀 İß é \x00 中文\n"),
    (9006, generate_text(-6, 30_000)),
    (-7, generate_text(-7, 30)),
    (2**62, generate_text(-8, 30)),
    (None, generate_text(-9, 30)),
]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a three-partition corpus DataFrame.

    Columns are `doc_id`, `text`, any declared in `extra_ddl`, and `COLLIDING_COLUMNS`.
    """
    docs = make_df(spark, f"doc_id long, text string{extra_ddl}", rows).repartition(3)
    return docs.withColumns(dict.fromkeys(COLLIDING_COLUMNS, lit("mine")))
