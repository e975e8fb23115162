from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from monthwise.sources.inputs import table_path
from tests.llm.build import EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA
from tests.support.build import make_arrow_table


@pytest.fixture(scope="session")
def corpus_dir(small_data, tmp_path_factory) -> str:
    """Directory with the smallest sample corpus plus edge cases, split into several files, and benchmark items."""
    data_dir = tmp_path_factory.mktemp("corpus")
    documents = pa.concat_tables(
        [
            pq.read_table(table_path(small_data, "documents")),
            make_arrow_table(DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS),
        ]
    )
    Path(table_path(data_dir, "documents")).mkdir()
    for shard_index in range(3):
        shard = documents.take(list(range(shard_index, len(documents), 3)))
        pq.write_table(
            shard, f"{table_path(data_dir, 'documents')}/{shard_index}.parquet"
        )
    edge_case_items = make_arrow_table(
        "item_id long, text string", [row[:2] for row in EDGE_CASE_DOCUMENTS]
    )
    benchmark_items = pa.concat_tables(
        [pq.read_table(table_path(small_data, "benchmark")), edge_case_items]
    )
    pq.write_table(benchmark_items, table_path(data_dir, "benchmark"))
    return str(data_dir)


@pytest.fixture(scope="session")
def corpus_duck(corpus_dir) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with a view for each table in `corpus_dir`."""
    connection = duckdb.connect()
    connection.read_parquet(
        f"{table_path(corpus_dir, 'documents')}/*.parquet"
    ).create_view("documents")
    connection.read_parquet(table_path(corpus_dir, "benchmark")).create_view(
        "benchmark"
    )
    return connection


@pytest.fixture(scope="session")
def sample(corpus_dir) -> list[dict]:
    """The documents in `corpus_dir`, sorted by ascending `doc_id`."""
    return (
        pq.read_table(table_path(corpus_dir, "documents")).sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def texts(sample) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in sample}


@pytest.fixture(scope="session")
def labelled_dir(small_data) -> str:
    """Directory of a sample corpus with enough labels to measure accuracy."""
    return str(Path(small_data).with_name("sf0.1"))
