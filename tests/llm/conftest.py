import os
from pathlib import Path

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string, component string, a int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build documents from texts, or from (doc_id, text) pairs, with extra columns of common names."""

    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, None, "s", len(t or ""), "k", None, 1) for i, t in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def plans_of_stored(monkeypatch):
    """Note the physical plan of the first table that a module stores under each name."""

    def watch(module):
        plans, stored = {}, module.stored

        def noting(df, name):
            plans.setdefault(name, df._jdf.queryExecution().executedPlan().toString())
            return stored(df, name)

        monkeypatch.setattr(module, "stored", noting)
        return plans

    return watch
