"""Small test corpora and helpers. All texts are synthetic."""

import os
import random
from collections import Counter

from quayside.runtime import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    "one",
    "One\x0b\x0ctwo  three  four  five\u0085\nsix\x1c seven",
    "naïve café ΟΔΟΣ İstanbul 漢字かな 😀😀 \x00 zero",
    "It's they'll don't!'s <|endoftext|>x <|startoftext|> a</w> 12345 3.14\n\nEnd.\n Next\nLine  ",
    "a" * 3001,
]

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row key count salt word bits size start length ids score spans block found range fingerprint".split()


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate space-separated random words of two to four syllables."""
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    word_rngs = (random.Random(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(
        "".join(word_rng.choices(syllables, k=word_rng.randint(2, 4)))
        for word_rng in word_rngs
    )


def make_edge_case_rows(texts=()):
    """Return ``texts`` and ``EDGE_CASE_TEXTS`` with unique ids, then rows with null, negative or duplicate ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a taken id"),
        (None, "no id"),
        (None, None),
        (-5, "one"),
    ]


def corpus(spark, rows):
    """Create a three-partition DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    extra_schema = ", ".join(f"{name} string" for name in CONFLICTING_COLUMN_NAMES)
    padded_rows = [(*row, *CONFLICTING_COLUMN_NAMES[:-1], None) for row in rows]
    return create_small_df(
        spark, padded_rows, f"doc_id long, text string, {extra_schema}"
    ).repartition(3)


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def has_python_stage(df):
    """Check whether a DataFrame's physical plan contains a Python operator."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
