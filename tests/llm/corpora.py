"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskloom.queries import Query, get_reference_sql

SYLLABLES = {
    "north": ("kal", "vik", "sto", "rum", "bjo", "hal"),
    "south": ("ña", "mi", "ció", "le", "pa", "que"),
    "east": ("ши", "ко", "да", "не", "ру", "мо"),
}
# Extra columns whose names collide with the operators' output and intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "key",
    "size",
    "label",
    "score",
    "kept",
    "ids",
    "start",
    "row_key",
    "found",
    "point",
    "_aside_1",
    "a.b",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int, lang: str = "north") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + (".\n" if i % 12 == 11 else " ") for i, word in enumerate(words)
    ).strip()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, generate_text(1, 80), "north", "web"),
    (1, generate_text(1, 80), "north", "web"),
    (1, generate_text(2, 70, "south"), "south", "web"),
    (2, generate_text(1, 80).upper(), "north", None),
    (3, generate_text(1, 80) + " tail", None, "web"),
    (None, generate_text(3, 60), "north", "web"),
    (None, generate_text(3, 60), "north", "books"),
    (None, None, None, None),
    (4, None, "north", "web"),
    (5, "", "north", "web"),
    (6, " \t\n\x0b\x0c\r ", "south", "web"),
    (7, " \t\n\x0b\x0c\r ", "south", "web"),
    (8, "123 456 !!!", "south", "web"),
    (9, "Ärger İ ǅ ß x \U0001f600\x00 é", "south", "books"),
    (10, "ärger İ ǅ ß x \U0001f600\x00 é", "south", "books"),
    (11, "kal", "north", "web"),
    (12, "a <|endoftext|> b\n\n<|endoftext|>  c", "north", "web"),
    (13, generate_text(4, 30_000), "north", "web"),
    (14, "kalvik" * 3000, "north", "web"),
    (-(2**63), generate_text(5, 90, "south"), "south", "web"),
    (2**63 - 1, generate_text(6, 90, "south"), "south", "web"),
]
EDGE_CASE_TEXTS = [(doc_id, text) for doc_id, text, _, _ in EDGE_CASE_ROWS]


def documents_table(
    rows: Sequence[tuple], extra_columns: Sequence[str] = ()
) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` tuples."""
    ids, texts, langs, sources = (
        [(*row, None, None)[i] for row in rows] for i in range(4)
    )
    return pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(langs, pa.string()),
            "source": pa.array(sources, pa.string()),
            "n_chars": pa.array(
                [None if text is None else len(text) for text in texts], pa.int64()
            ),
            **{
                name: pa.array(["extra"] * len(rows), pa.string())
                for name in extra_columns
            },
        }
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(documents_table(list(rows)))


def write_documents(output_dir: Path, rows: Sequence[tuple]) -> str:
    pq.write_table(
        documents_table(rows, COLLIDING_COLUMN_NAMES), output_dir / "documents.parquet"
    )
    return str(output_dir)


def read_texts(data_dir: str) -> list[tuple[int | None, str | None]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def run_reference_sql(query: Query, data_dir: str) -> Counter:
    """Run the query's reference SQL in DuckDB and return the rows as a multiset."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return Counter(connection.sql(get_reference_sql(query)).fetchall())
