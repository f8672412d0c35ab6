"""Fixtures that load the generated corpus as Python values for the reference implementations."""

import pytest

from tests.support import sql_rows


@pytest.fixture(scope="session")
def generated_docs(generated) -> list[tuple]:
    return sql_rows(generated, "SELECT doc_id, text FROM documents ORDER BY doc_id")


@pytest.fixture(scope="session")
def generated_quality(generated) -> dict[int, int]:
    return dict(sql_rows(generated, "SELECT doc_id, quality FROM labels"))
