import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from threatlens.session import build_session

    s = build_session("local[4]", "threatlens-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "6g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(autouse=True, scope="module")
def fresh_cache(spark):
    """Each test module starts without cached data from earlier modules."""
    spark.catalog.clearCache()
    yield
