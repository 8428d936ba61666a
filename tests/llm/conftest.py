"""All tests here run operators whose tasks import this package."""

import pytest

from rosterlab.llm.packaging import share_package


@pytest.fixture(autouse=True)
def packaged(spark):
    share_package(spark)
