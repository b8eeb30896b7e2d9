"""Small test corpora and helpers. All text generated here is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import sample_rows

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "an ber co da el fi go hu is ja ko lu mé no pa qui ro su ti ve".split()
_COMMON_WORDS = "the of and to in is that it".split()

# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    _fields _key _group _draw _band _offset _stream _rank _name _dropped _salt _place
    row_key word count weight hashes fingerprint score position Kept n_lines secrets personal_data
    licenses size shard block trusted _lot _tag _number draw group""".split()


def generate_text(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        )
        for _ in range(n_words)
    )


def edge_case_rows() -> Rows:
    """Return rows covering nulls, empty and long texts, unusual characters and duplicate rows/IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "One"),
        (904, "two words stay ONE\x1cword İK ÄÖ 😀😀 \x00"),
        (905, "\n".join(generate_text(905 + line, 300) for line in range(100))),
        (906, "x" * 20_000),
        (907, "again " * 5_000),
        (908, generate_text(908)),
        (908, generate_text(908)),
        (909, generate_text(909)),
        (909, generate_text(910)),
        (-5, generate_text(911)),
        (None, generate_text(912)),
        (None, generate_text(913)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from ``(id, text)`` or ``(id, text, source)`` tuples."""
    schema = pa.schema(
        {id_column: pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "odd.name"], lit("mine"))
    return docs.withColumns(extra_columns | {"tags": create_map(lit("k"), lit(1))})


def preserves_other_columns(rows: list, *overwritten: str) -> bool:
    """Return whether all conflicting columns except those in ``overwritten`` are unchanged."""
    names = [
        name
        for name in (*CONFLICTING_COLUMN_NAMES, "odd.name")
        if name not in overwritten
    ]
    return all(row[name] == "mine" for row in rows for name in names)


def sample_documents(data_dir: str, table: str = "documents") -> Rows:
    return [tuple(row.values())[:2] for row in sample_rows(data_dir, table)]


def row_multiset(rows: Iterable, *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)


def expected_multiset(rows: Rows, reference_fn: Callable[[str], tuple]) -> Counter:
    return Counter((doc_id, *reference_fn(text or "")) for doc_id, text in rows)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
