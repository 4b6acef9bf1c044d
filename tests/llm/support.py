"""Synthetic test documents, including edge cases that every operator must handle."""

import random

from pyspark.sql import functions as F

from tablewarden.llm.corpus import SCHEMAS
from tests.support import frame

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = "row fields spans rest node component_id size end epoch shard slot key score keep length ids".split()


def prose(seed, num_words, syllables="ka lo mi nu pe ra si tö vu ze".split()):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text, lang, source, n_chars)`` rows. Omitted fields are null."""
    return frame(spark, SCHEMAS["documents"], rows)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def make_edge_case_rows():
    """Return rows with null, empty, blank, long and duplicate texts, and extreme, null and duplicate IDs."""
    duplicate_text = prose("twin", 60)
    long_text = prose("long", 40_000)
    return [
        (-(2**63), None, None, None),
        (-7, "", "aa", "s"),
        (-6, " \t\n\x0b\x0c\r", "aa", None),
        (-5, "Ünï 字 😀 x\x00y", None, "é"),
        (-4, long_text, "aa", "s"),
        (-3, duplicate_text, "aa", "t"),
        (-3, duplicate_text, "aa", "t"),
        (-2, "a lesser version", "aa", "t"),
        (-2, "the greater version", "aa", "t"),
        (None, prose("nameless", 30), "aa", "s"),
        (2**63 - 1, duplicate_text, "aa", "s"),
    ]


def deduplicate_by_id(rows):
    """Map each non-null ID to its row with the lexicographically greatest text."""
    return {
        row[0]: row
        for row in sorted(
            (row for row in rows if row[0] is not None), key=lambda row: row[1] or ""
        )
    }


def brute_force_components(nodes, edges):
    """Map each node to the smallest node in its connected component, treating edges as undirected."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
