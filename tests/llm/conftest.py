from __future__ import annotations

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import frame


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(
        frame(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS)
    ).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return frame(spark, DOCUMENTS_SCHEMA, [])
