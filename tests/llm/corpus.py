"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import make_df

SYLLABLES = "ka lo mi ren tu sa vel or ни é ba zu fi po ge dy".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "One",
    "one two\x1cthree",
    "ÄB äb \U0001f600 x\x00y",
    None,
]


def random_text(seed, n_words: int = 60) -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def make_documents(spark, texts, ids=None) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return make_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one that needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "a.b")})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
