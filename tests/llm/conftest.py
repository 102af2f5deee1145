import pytest

from sensorlake.llm.vocabulary import (
    Vocabulary,
    read_rank_file,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    create_table_df,
)


@pytest.fixture(scope="session")
def ranked() -> Vocabulary:
    return read_rank_file(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="session")
def byte_level() -> Vocabulary:
    return read_tokenizer_json(resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def word_ended() -> Vocabulary:
    return read_tokenizer_json(resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Return the edge-case texts, one very long text and a pair of duplicates."""
    return [*EDGE_CASE_TEXTS, prose(0, 60_000), prose(1), prose(1)]


@pytest.fixture(scope="session")
def corpus_dir(spark, texts, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    create_documents_df(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    create_table_df(spark, "labels", []).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)
