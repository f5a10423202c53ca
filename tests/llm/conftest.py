import re

import pytest

from tallyhouse.llm import corpus
from tallyhouse.llm.tokens import load_tokenizer
from tests.support import read_landing_table


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    """Return a reference encoder that passes the full text to the ``tokenizers`` library."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_texts(small_dir) -> list[str]:
    return [row["text"] for row in read_landing_table(small_dir, "documents")]


@pytest.fixture
def assert_native(monkeypatch):
    """Assert that no intermediate or final physical plan uses Python execution or a cross join."""
    spilled_dfs, original_spill = [], corpus.spill
    monkeypatch.setattr(
        corpus, "spill", lambda rows: spilled_dfs.append(rows) or original_spill(rows)
    )

    def check_plans(result_df) -> None:
        for df in (*spilled_dfs, result_df):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert not re.search(
                "Python|Arrow|Pandas|CartesianProduct|NestedLoop", plan
            )

    return check_plans
