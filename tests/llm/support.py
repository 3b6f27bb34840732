"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import Record

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE  two\tthree",
    "no break here \x1c \x85 😀 é\x00 İ ß",
]

# Names that the operators use for intermediate and output columns, and one that needs quoting.
CLASHING_NAMES = "id row key block size weight words host hash range chunk state _host _fields _salt a.b".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate random text that shares no word shingles with text from another seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n_words))


def edit_words(text: str, *positions: int, mark: str = "x") -> str:
    return " ".join(
        word + mark if position in positions else word
        for position, word in enumerate(words(text))
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(tokens: Sequence[str], width: int = 5) -> set[tuple[str, ...]]:
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else []
    return {tuple(tokens[start : start + width]) for start in starts}


def table(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        ddl,
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with an extra column for each of the ``CLASHING_NAMES``."""
    return with_clashing_columns(table(spark, rows, "doc_id long, text string"))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(3).withColumns(
        {name: lit(f"my {name}") for name in CLASHING_NAMES}
    )


def assert_clashing_columns_kept(rows: Sequence[Record]) -> None:
    assert rows and all(
        row[name] == f"my {name}" for row in rows for name in CLASHING_NAMES
    )


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for file in data_dir.glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()
