"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.jobs import get_reference_sql
from rollbook.sources.deliveries import delivery_path
from tests.support.tables import collect_rows

Document = tuple[int | None, str | None]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id ids kept score count group bucket spans length offset start piece component_id keep_id"
    " n_links vector row weight _route"
).split()


def prose(seed: int, words: int) -> str:
    """Generate sentences of random nonsense words, a few sentences per line."""
    rng = random.Random(seed)
    syllables = "ta re mi no lu ka si do pe ña ü ver".split()
    parts = []
    while words > 0:
        length = min(words, rng.randint(5, 14))
        sentence = (
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
        )
        parts.append(" ".join(sentence).capitalize() + rng.choice([". ", ". ", ".\n"]))
        words -= length
    return "".join(parts).strip()


def make_edge_case_documents() -> list[Document]:
    """Return null, empty, blank and long texts, duplicate texts, rows and ids, and boundary ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One"),
        (5, "oNE"),
        (6, prose(6, 60_000)),
        (7, prose(7, 120)),
        (7, prose(7, 120)),
        (8, prose(7, 120)),
        (9, "an earlier version"),
        (9, "the greatest version"),
        (None, prose(10, 30)),
        (-(2**63), "ÉCOLE 日本語 \0 😀 <|endoftext|> it's"),
        (2**63 - 1, "éCOLE 日本語 \0 😀 <|endoftext|> it's"),
        (11, "a" * 5000),
    ]


def texts_by_id(documents: Iterable[Document]) -> dict[int, str]:
    """Deduplicate like the id-keyed operators, keeping the greatest text for each non-null id."""
    texts = {}
    for doc_id, text in documents:
        if doc_id is not None:
            texts[doc_id] = max(text or "", texts.get(doc_id, ""))
    return texts


def make_documents_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Build a three-partition documents DataFrame with null metadata and conflicting columns."""
    documents = list(documents)
    ids, texts = ([row[column] for row in documents] for column in (0, 1))
    table = pa.table(
        {"text": pa.array(texts, pa.string()), "doc_id": pa.array(ids, pa.int64())}
    )
    null_columns = (
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).selectExpr("*", *null_columns)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("other") for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def read_sample_column(data_dir: str, table: str, column: str) -> dict:
    """Read a column of a sample table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(delivery_path(data_dir, table))
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = collect_rows(df)
    rows_by_key = {row.pop(key): row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def run_reference_sql(query, data_dir: str) -> list[dict]:
    """Run a query's reference SQL in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(delivery_path(data_dir, "documents"))
        )
        return connection.sql(get_reference_sql(query)).to_arrow_table().to_pylist()


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
