"""Synthetic words and documents for tests. Contains no real text."""

import random

from staywatch.sources.files import create_small_df

SYLLABLES = {
    "ka": "ka ki ku mo ra shi to na yu".split(),
    "or": "orr urg gha zug nak rok dur bad".split(),
    "el": "el ia lin ae wen thi syl mé".split(),
}

# Inputs that every operator must handle without failing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "1234 !?",
    "\x00",
    "İstanbul ẞ 🙂 漢字",
    "x" * 5_000,
]


def words(seed, count, language="ka"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(seed, count, language="ka"):
    return " ".join(words(seed, count, language))


def make_documents_df(spark, texts):
    """Build a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return create_small_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def add_conflicting_columns(df, *col_names):
    """Add columns whose names collide with an operator's output and temporary columns."""
    return df.selectExpr(
        "*", *[f"'own' AS `{name}`" for name in (*col_names, "odd.name")]
    )


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
