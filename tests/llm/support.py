"""Test corpus builders and comparison helpers. All text is synthetic, in made-up languages."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from laneledger.specs import load_sql_spec
from laneledger.workspace import materialize

SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to vu we ya zo ba de fi gu".split(),
    "bb": "sch ung eit ör pf ach ütz ein str öl äm ber tz ch".split(),
    "cc": "при сто во ни ка ло жу ды ще мя зер ть".split(),
}

# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_COLUMNS = """
    key root region record kept score ids spans removed tokens words lines rest point group bucket
    doc_key row_key line_no id copy held at start bytes doc tie count n_words width lang_pred size
    item_id item_key hash rank window n_windows toxic terms matches mask leads
""".split()


def generate_text(seed: object, num_words: int = 60, lang: str = "aa") -> str:
    """Generate one line of random words, deterministic for a given seed."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_near_duplicate(text: str, num_edits: int, seed: object) -> str:
    """Return a copy of ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = Random(str(seed)), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text((seed, i), 1)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, duplicate rows and conflicting IDs."""
    return [
        (9000, None, None, None),
        (9001, ""),
        (9002, " \t\n\v\f\r\n"),
        (9003, "x"),
        (9004, "🌸 店 É \x00 two\r\nlines\n"),
        (9005, generate_text("long", 50_000)),
        (9006, generate_text("twice")),
        (9006, generate_text("twice")),
        (9007, generate_text("one")),
        (9007, generate_text("other")),
        (None, generate_text("no id"), "aa", None),
        (None, None),
        (-5, generate_text("negative"), None, "web"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], files: int = 3
) -> DataFrame:
    """Materialize ``(doc_id, text[, lang[, source]])`` rows, adding all ``CLASHING_COLUMNS``."""
    padded_rows = [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows]
    df = spark.createDataFrame(
        padded_rows, "doc_id long, text string, lang string, source string"
    )
    extra_columns = {name: lit("other") for name in CLASHING_COLUMNS}
    df = df.withColumns({"n_chars": length("text").cast("long"), **extra_columns})
    return materialize(df.repartition(files))


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row, for order-insensitive comparisons."""

    def to_hashable(value: object) -> Hashable:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(items: Sequence, width: int = 5) -> frozenset:
    """Return all ``width``-item shingles. Shorter input is one shingle; empty input has none."""
    starts = range(max(len(items) - width + 1, min(len(items), 1)))
    return frozenset(tuple(items[start : start + width]) for start in starts)


def brute_force_components(
    sets: Sequence[frozenset], threshold_pct: int
) -> tuple[list[set[int]], list[int]]:
    """Return each set's connected component and degree, using all-pairs Jaccard similarity."""
    components = [{i} for i in range(len(sets))]
    degrees = [0] * len(sets)
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    return components, degrees


def run_library_sql(name: str, data_dir: str) -> Counter:
    """Run the named SQL spec in DuckDB on the tables in ``data_dir`` and return a row multiset."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return to_multiset(connection.sql(load_sql_spec(name)).fetchall())
