"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

# The operators' internal column names, plus a dotted name that looks like a nested field.
CONFLICTING_COLUMNS = "words spans start count row hash candidates fingerprint score anchor row.text".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï Çödé 😀 a\u00a0b",
    "\ufeffmark\x00nul\x1cfile\x85next",
]


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark: SparkSession, texts: dict) -> DataFrame:
    return create_df(spark, texts.items(), DOCUMENTS_SCHEMA)


def create_edge_case_documents(spark: SparkSession, texts: dict) -> DataFrame:
    """Create a corpus with every row duplicated, plus null-ID rows and conflicting columns."""
    rows = [*texts.items(), *texts.items(), *((None, text) for text in texts.values())]
    return create_df(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", *(f"'x' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def index_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "éß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)
    )


def generate_repetitive_texts(seed: int, count: int = 60) -> dict[int, str | None]:
    """Generate texts from shared passages, with duplicates, edits, periodic text and edge cases."""
    rng = random.Random(seed)
    passages = [prose(seed * 100 + i, rng.randint(5, 90)) for i in range(12)]

    def sample_segment() -> str:
        passage = rng.choice(passages)
        excerpt = passage[rng.randrange(len(passage) // 3) :][: rng.randint(20, 600)]
        return rng.choice(
            [passage, excerpt, prose(rng.getrandbits(32), rng.randint(1, 30))]
        )

    sizes = [rng.randint(1, 5) for _ in range(count)]
    texts = [
        rng.choice(" \n\t").join(sample_segment() for _ in range(size))
        for size in sizes
    ]
    texts += [
        *texts[:3],
        *EDGE_CASE_TEXTS,
        "a" * 300,
        "ab " * 200,
        "é" * 70,
        "\x00" * 120,
    ]
    return dict(zip(rng.sample(range(-50, 1000), len(texts)), texts, strict=True))


def read_sample_table(source_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()


def run_corpus_sql(query: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
