"""Synthetic test documents: random text, plus the edge-case rows that every operator must handle."""

import random

from pyspark.sql.functions import lit

from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators themselves use, for testing name collisions.
COLLIDING_COLUMNS = (
    "score spans leaks kept removed token_ids decoded signature digest text_key text_hash start end kind "
    "value count row word a b component_id n_shingles toxic votes lang_pred shingles ids"
).split()


def random_text(seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def with_edge_case_rows(rows):
    """Return ``rows`` followed by edge cases: null, empty, blank and very long text, duplicates and a null ID."""
    duplicate_row = (9_004, random_text("twice", 30))
    edge_cases = [
        (9_000, None),
        (9_001, ""),
        (9_002, " \t\n"),
        (9_003, random_text("long", 60_000)),
        duplicate_row,
        duplicate_row,
    ]
    return [*rows, *edge_cases, (None, random_text("no id", 30))]


def documents(spark, rows, schema=DOCS_SCHEMA):
    """Create a multi-partition DataFrame from ``rows``, with ``COLLIDING_COLUMNS`` added."""
    return (
        create_df(spark, schema, rows)
        .repartition(3)
        .withColumns({name: lit("extra") for name in COLLIDING_COLUMNS})
    )
