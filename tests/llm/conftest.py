import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from linernotes.llm.queries import TOKENIZER
from linernotes.llm.tokens import tokenizer_file


@pytest.fixture(scope="session")
def tokenizer_path():
    return tokenizer_file(TOKENIZER)


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    """Return a reference encoder that passes the full text directly to the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
