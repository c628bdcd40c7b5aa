import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from gridcast import session
from gridcast.warehouse import Warehouse
from tests import odd_tables

_OUTCOME_KEY = pytest.StashKey()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        session.builder("gridcast-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
    )
    with builder.getOrCreate() as spark:
        spark.sparkContext.setLogLevel("ERROR")
        yield spark


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_rows():
    return odd_tables.generate_tables(seed=7)


@pytest.fixture(scope="session")
def odd_dir(spark, odd_rows, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(output_dir, odd_rows)
    return str(output_dir)


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a setter for Spark session options and restore the original values on teardown."""
    original_conf = {}

    def set_option(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_option
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def side_by_side(request):
    """Run all selected cases of a parametrized test concurrently, reporting each outcome separately.

    Query planning dominates the runtime on small tables, so several concurrent queries take little longer than one.
    """

    def run(check):
        if _OUTCOME_KEY not in request.node.stash:
            with ThreadPoolExecutor(6) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        case.stash[_OUTCOME_KEY] = pool.submit(
                            check, **case.callspec.params
                        )
        request.node.stash[_OUTCOME_KEY].result()

    return run
