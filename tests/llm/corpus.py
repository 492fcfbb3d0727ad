"""Builders for small test corpora. All text in these tests is synthetic."""

import random
from collections import defaultdict
from functools import cache, reduce
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpace.llm.tokenizing import resolve_tokenizer_path
from tests.compare import assert_same_rows, collect_rows
from tests.rows import create_df

SYLLABLES = {
    "aa": "ka lo mi tu ren sa vo li nu pe dar shi".split(),
    "bb": "sch ung ei ber ach keit zu pf ge lich är ött".split(),
    "cc": "жи ра но ск ве ту ла ом пре да ль ци".split(),
}


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate text in a synthetic language. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *indices: int, mark: str = "changed") -> str:
    """Return ``text`` with the words at ``indices`` replaced by ``mark``."""
    return " ".join(
        mark if i in indices else word for i, word in enumerate(text.split())
    )


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_df(spark, list(rows), "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns set to their own names, including one with a dot and a backtick."""
    return df.select("*", *(F.lit(name).alias(name) for name in (*names, "odd.`name")))


def sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_reference_query(query: str, data_dir: str, table_name: str) -> pa.Table:
    """Run a DuckDB query against one table in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.read_parquet(str(Path(data_dir, f"{table_name}.parquet"))).create_view(
            table_name
        )
        return conn.sql(query).to_arrow_table()


def assert_matches_reference(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a result has the columns, types and rows of a query over ``documents``."""
    actual = result.toArrow()
    expected = run_reference_query(query, data_dir, "documents")
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def xxhash64(*parts: bytes) -> int:
    """Reproduce Spark's ``xxhash64``, which seeds each part's hash with the previous hash."""
    unsigned = reduce(lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42)
    return (unsigned + 2**63) % 2**64 - 2**63


def token_ids(text: str | None) -> list[int]:
    """Return a document's token ids in a training sequence, using the tokenizer directly."""
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 1]


def unpack_documents(sequences: DataFrame) -> list[tuple]:
    """Unpack sequences into sorted ``(position, epoch, doc_id, token_ids)`` tuples."""
    pieces_by_doc = defaultdict(dict)
    packed = sequences.select(
        "ids", "offsets", "pieces", "positions", "epochs", "doc_ids"
    )
    for token_bytes, offsets, *metadata in collect_rows(packed):
        for ids, piece_index, *doc_key in zip(
            np.split(np.frombuffer(token_bytes, "<u4"), offsets[1:]), *metadata
        ):
            assert piece_index not in pieces_by_doc[tuple(doc_key)]
            pieces_by_doc[tuple(doc_key)][piece_index] = ids
    return [
        (*doc_key, np.concatenate([pieces[i] for i in range(len(pieces))]).tolist())
        for doc_key, pieces in sorted(pieces_by_doc.items())
    ]


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
