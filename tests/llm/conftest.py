import os

import pytest
from tokenizers import Tokenizer

from daybook.llm.tokens import DEFAULT_VOCABULARY


@pytest.fixture
def only_hinted_broadcasts(spark):
    """Disable automatic broadcast joins so that joins are planned as they are for large tables."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(config_key)
    spark.conf.set(config_key, "-1")
    yield
    spark.conf.set(config_key, original_threshold)


@pytest.fixture(scope="session")
def encode():
    """Return a function that encodes text to token ids using the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
