"""Helpers for building small synthetic corpora, and edge cases every operator must handle."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "12345 !!!",
    "\x00nul\x00",
    "\ufeffÉTÉ été \U0001f600 漢字\u00a0wide\u2028e\u0301",
    "twice the same",
    "twice the same",
]


def table(spark, schema, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    spark_schema = StructType.fromDDL(schema)
    rows = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))
    )


def documents(spark, texts, ids=None):
    """Create a documents DataFrame, with sequential IDs from 0 unless `ids` is given."""
    return table(
        spark, "doc_id long, text string", zip(ids or range(len(texts)), texts)
    )


def with_conflicting_columns(df, *column_names):
    """Add columns whose names collide with an operator's temporary or output columns."""
    return df.withColumns(dict.fromkeys([*column_names, "dotted.name"], F.lit("mine")))


def generate_text(
    seed, n_words, syllables=("ka", "lo", "mi", "nu", "ra", "se", "ti", "vo")
):
    """Generate text from random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def assert_matches_duckdb(actual_df, data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        expected = connection.execute(query)
        assert actual_df.columns == [column[0] for column in expected.description]
        assert_rows_equal(actual_df, expected.fetchall())
