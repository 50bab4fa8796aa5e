from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from adloom.llm import bpe
from adloom.llm.queries import load_tokenizer
from tests.llm.support import make_df


@pytest.fixture(scope="session")
def sample(data_dir) -> Callable[[str], list[dict]]:
    """Return a function that reads a sample table without Spark."""
    return lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def documents(spark) -> Callable[[list[str | None]], DataFrame]:
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: make_df(
        spark, list(enumerate(texts)), "doc_id long, text string"
    )


@pytest.fixture(scope="session")
def automaton() -> bpe.Automaton:
    return load_tokenizer()
