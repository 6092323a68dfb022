"""Small synthetic corpora and edge-case rows for operator tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = (
    "an be chi do er fa gu he in jo ka le mi no or pa que ri so tu ver wa ñu ßo".split()
)
SHORT_WORDS = "the of and a to in is it".split()

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "row key node root digest size rank leaks spans score kept host verdict n_words n_tokens "
    "length offset sequence_id piece ids payload page content vote features tie_breaker"
).split()


def prose(seed: int, num_words: int) -> str:
    """Generate `num_words` synthetic words, split into sentences and lines."""
    rng = random.Random(seed)
    words, is_sentence_start = [], True
    for _ in range(num_words):
        long_word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(SHORT_WORDS) if rng.random() < 0.3 else long_word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3])[0]
        words.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(words).strip()


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply `num_edits` random word substitutions, deletions or insertions to `text`."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"w{rng.randrange(10**6)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [new_word, words[index]]]
        )
    return " ".join(words)


def make_low_quality_text(seed: int, num_words: int) -> str:
    """Generate text with one of four deliberate quality defects, selected by `seed`."""
    words = prose(seed, num_words).split()
    return [
        " ".join(f"{word}$$$" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(f"{word} {word} {word}" for word in words),
    ][seed % 4]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c "),
    (4, "one"),
    (5, prose(1, 60)),
    (5, prose(1, 60)),
    (5, prose(2, 40)),
    (None, prose(3, 30)),
    (None, None),
    (-7, prose(1, 60)),
    (
        8,
        "İSTANBUL e\u0301 ΟΔΟΣ 日本語のテキスト 😀\u00a0 \u2003 x\x00y\x1c! <|endoftext|>it's",
    ),
    (9, "a" * 30_000),
    (2**62, prose(4, 30_000)),
]


def build_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame with `doc_id` and `text` columns."""
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    extra_columns = [
        name for name in [*CONFLICTING_COLUMNS, "a.b c"] if name not in df.columns
    ]
    return df.withColumns({name: lit("extra") for name in extra_columns})


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a Parquet table without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
