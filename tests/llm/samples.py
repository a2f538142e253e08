"""Small test corpora. All texts are synthetic, including the toxic and low-quality ones."""

import random

from pyspark.sql.functions import lit

from tests.support import make_df

_SYLLABLES = "ka mo ri tu sen pa vo du ne zo bu fa gé wo".split()

# Names that the operators use for intermediate columns, and one that needs quoting.
COLLIDING_COLUMNS = (
    "row score key range run first digest class words statistics count a.b".split()
)


def generate_text(rng, num_words):
    """Generate sentences of synthetic words, in which short words recur more often."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + rng.choice([""] * 9 + [".", ",", ".\n"]) for word in words)


def generate_typical_rows(num_rows, seed=0, first_id=1000):
    rng = random.Random(seed)
    return [
        (first_id + n, generate_text(rng, rng.randint(40, 300)))
        for n in range(num_rows)
    ]


def edge_case_rows():
    """Return nulls, blanks, unusual characters, very long texts, and duplicate rows and ids."""
    rng = random.Random(1)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, "It's 1,024 ÉTÉS  naïvé   straße İ ΟΔΟΣ 東京 🙂🙂\x00\x1f we'll\n\n"),
        (6, generate_text(rng, 30_000)),
        (7, "x" * 20_000),
        (8, "the same row twice"),
        (8, "the same row twice"),
        (9, "one id"),
        (9, "with two texts <|endoftext|>"),
        (None, "no id at all"),
        (None, None),
        (-(2**63), "the least id"),
        (2**63 - 1, "the greatest id"),
    ]


def documents(spark, rows, num_partitions=3):
    """Build a documents DataFrame from `rows`, with `COLLIDING_COLUMNS` appended."""
    df = make_df(spark, rows, "doc_id long, text string").repartition(num_partitions)
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def with_colliding_columns(rows):
    """Append the colliding column values to each row, to match the output of `documents`."""
    return [(*row, *COLLIDING_COLUMNS) for row in rows]


def by_id(row):
    """Return a sort key that orders rows by id, nulls last."""
    return row[0] is None, row[0] or 0
