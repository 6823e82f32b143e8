"""Small test corpora and helpers. All texts, names and numbers in these tests are synthetic."""

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import collect_sorted_tuples

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *"count document text_key leaf line tokens gone n draw copies epoch domain further".split(),
    *"row mentions edits new pii_spans load place shard through fingerprint score".split(),
    *"content digest features match lines_dropped is_keeper _Range _Salt a.b".split(),
)


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate sentences of random pseudo-words, different for each seed."""
    rng = Random(seed)
    syllables = "ka lo mi ren tas vu shi por el an dro que ni sal te bo".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        word + "." * (i % 11 == 10) for i, word in enumerate(words)
    ).capitalize()


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Create a documents DataFrame from texts (IDs start at 0) or tuples of the leading columns."""
    records = []
    for i, row in enumerate(rows):
        fields = dict(
            zip(DOCUMENT_SCHEMA.names, row if isinstance(row, tuple) else (i, row))
        )
        n_chars = None if fields["text"] is None else len(fields["text"])
        records.append({"lang": "en", "source": "web", "n_chars": n_chars} | fields)
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank and very long texts, and duplicate rows and IDs."""
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \t\n\r\n", "en", None),
        (
            4,
            "\n".join(generate_text(seed, 500) for seed in range(100, 160)),
            "en",
            "web",
        ),
        (5, generate_text(5), "de", "books"),
        (5, generate_text(5), "de", "books"),
        (6, generate_text(6), "en", "web"),
        (6, generate_text(7), "en", "web"),
        (None, generate_text(8), None, None),
        (7, "12 345 !!!", "en", "web"),
        (8, "Ünï 漢字 😀 İ\0x", "fr", "web"),
        (9, "x" * 150_000, "en", "web"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_columns_preserved(result: DataFrame, *output_columns: str) -> None:
    """Assert that the conflicting columns are unchanged, except for ``output_columns``."""
    table = result.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    for name in set(CONFLICTING_COLUMNS) - set(output_columns):
        assert set(table[name].to_pylist()) == {"mine"}, name


def collect_sorted_ids(docs: DataFrame) -> list[int | None]:
    """Collect document IDs in ascending order, nulls last."""
    return [doc_id for (doc_id,) in collect_sorted_tuples(docs.select("doc_id"))]


def run_corpus_sql(statement: str, **tables: DataFrame) -> pa.Table:
    """Run a SQL statement in DuckDB with the given DataFrames registered as tables."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(statement).to_arrow_table()
