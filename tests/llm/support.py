"""Helpers for building small test corpora. All generated text is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.results import sql_file_path

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = "an be co da el fi go hu in jo ka lo me nu or pa re si tu ve".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\r\x0b\x0c",
    "x",
    "\0",
    "日本語 😀 é İ",
    "z" * 300_000,
]


def generate_prose(seed, num_words=120):
    """Generate sentences of random pseudo-words, with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def make_document_table(records):
    """Build an Arrow table from texts (with their index as ID) or tuples of leading columns."""
    table_rows = []
    for index, record in enumerate(records):
        values = record if isinstance(record, tuple) else (index, record)
        defaults = {"lang": "en", "source": "web", "n_chars": len(values[1] or "")}
        table_rows.append(defaults | dict(zip(DOCUMENTS_SCHEMA.names, values)))
    return pa.Table.from_pylist(table_rows, DOCUMENTS_SCHEMA)


def documents(spark, records):
    return spark.createDataFrame(make_document_table(records)).repartition(3)


def with_conflicting_columns(df, *names):
    """Add columns that collide with operators' internal names, plus one that needs escaping."""
    for name in (*names, "_0", "odd.`name"):
        df = df.withColumn(name, df[df.columns[0]].cast("string"))
    return df


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def load_sample_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def load_sample_labels(data_dir, column):
    table = pq.read_table(f"{data_dir}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def assert_query_matches_sql(spark, query, data_dir):
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        expected = connection.sql(sql_file_path(query).read_text()).to_arrow_table()
    result = query(spark, data_dir).toArrow()
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert (
        result.sort_by("doc_id").to_pylist() == expected.sort_by("doc_id").to_pylist()
    )
