"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "best block bucket component_id computed count digest group group_size hash id identity kept length node "
    "place rank row size start tag token weight winner"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 2000) -> str:
    """Generate a text of random alphabetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aebnodurkt")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering nulls, empty and very long texts, ties, duplicate rows and duplicate IDs."""
    duplicate_text = generate_text(1, 40)
    long_text = generate_text(2, 60_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, duplicate_text),
        (6, duplicate_text.replace(" ", "\n ")),
        (None, duplicate_text),
        (None, generate_text(3, 30)),
        (None, None),
        (7, generate_text(4, 30)),
        (7, generate_text(5, 30)),
        (8, long_text),
        (9, f"{long_text} end"),
        (10, "One"),
        (11, "ONE two"),
        (-12, "É é 😀 日本語\x00\x1c\x85 ß"),
        (2**62, "x" * 20_000),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a partitioned DataFrame of ``doc_id`` and ``text``, plus extra columns with conflicting or dotted names."""
    docs_df = make_df(spark, "doc_id long, text string", rows).repartition(
        num_partitions
    )
    return docs_df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, "dotted.name")}
    )


def split_words(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest ID in each row's connected component, given ``edges`` between row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in list(components[dst]):
                components[node] = components[src]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
