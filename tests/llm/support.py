"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "hash content row key lane lanes hot_key label count place fingerprint group overlaps marks offset address "
    "Score replacements token_ids whole_row metadata a.b back`tick"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ko ri mu te sa lo ni ve du"
) -> str:
    """Generate reproducible text from synthetic words of one to four syllables."""
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Covers null, blank and very long texts, all kinds of whitespace, duplicate rows, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r "),
    (4, "One"),
    (5, "two  Words"),
    (6, "Ünï côde 漢字 🙂 İ\x00\x1c\u0085 tab\tline\nfeed\fend\r"),
    (7, generate_text(1, 70)),
    (7, generate_text(1, 70)),
    (7, generate_text(2, 70)),
    (None, generate_text(1, 70)),
    (None, None),
    (-(2**63), generate_text(2, 70)),
    (2**63 - 1, generate_text(3, 70_000)),
    (8, "x" * 20_000),
    (9, "again " * 300),
    (10, "again " * 120),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add a literal column for each name in CONFLICTING_COLUMN_NAMES."""
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    return list(
        zip(
            *pq.read_table(
                Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def run_corpus_sql(
    data_dir: str, query: str, table_name: str = "documents"
) -> pa.Table:
    """Run a DuckDB query against a Parquet table in data_dir."""
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        conn.register(
            table_name, pq.read_table(Path(data_dir, f"{table_name}.parquet"))
        )
        return conn.sql(query).to_arrow_table()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
