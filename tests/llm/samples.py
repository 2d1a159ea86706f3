"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelrisk.runtime import create_local_df
from tests.llm.brute_force import Row

# Column names that the operators also use, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "block",
    "row_key",
    "group",
    "point",
    "length",
    "score",
    "size",
    "kept",
    "ids",
    "key",
    "row",
    "lang_pred",
)
_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti to it".split(),
    "fi": "ää kk uu ll yö ssa lla ko ja vi mä pu hy sä tt ky nen ki ru lö".split(),
    "ru": "ст но то на ен ов ни ра во ко ро по пр ер ос ал го ли от ре".split(),
}


def generate_prose(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, with a few frequent words and many rare ones."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.choice([1, 2, 3, 4])))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0] for word in words
    ).strip()


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, deletions or insertions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        new_word = f"x{rng.randrange(10**6)}"
        words[position : position + 1] = rng.choice(
            [[new_word], [], [new_word, words[position]]]
        )
    return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Build rows with nulls, blanks, a very long text and word, unusual characters, and duplicate rows, ids and texts."""
    shared_text = generate_prose(1, 120)
    long_text = generate_prose(2, 30_000)
    return [
        (5, None),
        (6, ""),
        (7, " \t\r\n\x0b\x0c "),
        (8, "one"),
        (9, "ONE"),
        (-(2**63), shared_text),
        (2**63 - 1, shared_text),
        (10, f"{generate_prose(3, 40)} {shared_text}\n{generate_prose(4, 10)}"),
        (11, shared_text.replace(" ", " \t")),
        (12, apply_random_edits(shared_text, 0, 1)),
        *[(13, generate_prose(5, 90))] * 2,
        (14, generate_prose(6, 70)),
        (14, generate_prose(6, 70) + " tail"),
        (None, shared_text),
        (None, generate_prose(7, 80)),
        (None, None),
        (15, generate_prose(7, 80)),
        (16, long_text),
        (17, long_text[100_000:150_000]),
        (18, "spam " * 3_000),
        (19, "spam " * 70),
        (20, "z" * 70_000),
        (21, "a\x00b c d　e 😀 <|endoftext|> 漢字かな İ'll  é " * 12),
        (22, generate_prose(8, 60, "ru") + " " + generate_prose(8, 60, "ru")),
        (23, "ю" + generate_prose(8, 60, "ru")[1:]),
    ]


def corpus(spark: SparkSession, rows: Sequence[Row]) -> DataFrame:
    """Build a documents DataFrame coalesced to three partitions, with ``CONFLICTING_COLUMNS`` added."""
    docs = create_local_df(spark, rows, "doc_id long, text string").coalesce(3)
    docs_with_metadata = docs.selectExpr(
        "*", "'en' AS lang", "string(NULL) AS source", "bigint(length(text)) AS n_chars"
    )
    return docs_with_metadata.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("clash"))
    )


def read_table_rows(
    data_dir: Path | str,
    table_name: str = "documents",
    columns: Sequence[str] = ("doc_id", "text"),
) -> list[tuple]:
    """Read the given columns of a sample Parquet table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]
