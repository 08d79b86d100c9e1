"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names the operators use themselves, added to inputs to test for name collisions.
CLASHING_NAMES = (
    "anchor block component_id content count epoch hash host kept leader n_tokens n_words packed"
    " participant position rejected row score section size slack start stratum stretch tokens"
    " weight words wrapper"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "1234 5678",
    "naïve 😀 café\r\n",
    "a\x00b",
    "漢字 かな",
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 2
) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names clash with operator columns.

    Tuples follow the field order of `DOCUMENTS`; omitted trailing fields are null.
    """
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    return with_clashing_columns(spark.createDataFrame(table).coalesce(num_partitions))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CLASHING_NAMES})


def read_parquet_rows(folder: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def index_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def prose(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi nu ra se ti vo"
) -> str:
    """Generate random sentences of words built from `syllables`."""

    def make_word() -> str:
        word = "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        return word + "." * (rng.random() < 0.1)

    return " ".join(make_word() for _ in range(num_words))
