import os
from pathlib import Path

import pytest

from tallyhour.execution import session_settings
from tallyhour.operators import joins


@pytest.fixture
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins and treat any join key with more than five rows as skewed."""
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 5)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
