"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sa",
    "vel",
    "or",
    "ni",
    "da",
    "é",
    "ph",
    "ux",
    "ble",
    "zo",
    "wi",
)

# Edge cases for tokenization, hashing and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE  two\nThree",
    "İstanbul ΣΟΦΟΣ Straße é ́x",
    "no break line\x1funit\x00nul",
    "😀 emoji 👩‍👩‍👧 and 東京都",
    "“quoted”—dashed… it's 3.14",
    "x" * 3000,
    "again " * 500,
]


def random_words(seed, num_words=80, syllables=SYLLABLES):
    """Generate random words with a skewed frequency distribution: a few are very common and most are rare."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.choice((1, 2, 3, 3, 4))))
        for _ in range(num_words)
    ]


def text(seed, num_words=80, syllables=SYLLABLES):
    return " ".join(random_words(seed, num_words, syllables))


def documents(spark, texts, ids=None, **columns):
    """Create a DataFrame with ``doc_id`` (sequential from 0 by default), ``text`` and any extra columns."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    )


def with_conflicting_columns(df, *names):
    """Add columns that collide with an operator's internal column names, plus one whose name requires quoting."""
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in (*names, "odd.name"))
    )


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
