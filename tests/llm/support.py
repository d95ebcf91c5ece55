"""Synthetic text and DataFrame helpers for the corpus tests."""

import random
import re

from tillhouse.sources.literals import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "north": "ka ki ko ku ta ti to tu sa si so su ha hi ho".split(),
    "south": "bré blé dré mer ven lem nel vèr gre ble den men".split(),
    "east": "жи да но ру ми за ле во пы ще бя гу".split(),
}


def generate_text(seed, n_words, lang="north"):
    rng = random.Random(f"{lang} {seed}")
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark, rows):
    """Build a documents DataFrame from (doc_id, text) tuples with optional lang and source."""
    padded_rows = [(*row, *("north", "web")[len(row) - 2 :]) for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return create_literal_df(spark, rows_with_length, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df, *names):
    """Add columns that collide with operator-generated names, plus one that needs escaping."""
    default_names = ["row", "key", "count", "digest", "variant", "odd.`name`"]
    escaped_names = (name.replace("`", "``") for name in {*default_names, *names})
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in sorted(escaped_names))
    )


def collect_sorted_rows(df, *columns):
    return sort_rows(df.select(*columns or "*").collect())


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
