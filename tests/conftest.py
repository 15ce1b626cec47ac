import inspect
from concurrent.futures import FIRST_EXCEPTION, Future, ThreadPoolExecutor, wait
from pathlib import Path

import pytest

from lineloom.session import build_session
from tests import awkward, golden
from tests.support import write_tables

# Read-only fixtures that are safe to share between concurrent tests.
SHAREABLE_FIXTURES = {"spark", "golden_dir", "awkward_dir", "awkward_tables"}
MODULE_SHAREABLE_FIXTURES = {"catalog", "asset_graph"}
_OUTCOME_KEY = pytest.StashKey[Future]()


def _get_test_params(test: pytest.Function) -> dict:
    return test.callspec.params if hasattr(test, "callspec") else {}


def _get_fixture_names(test: pytest.Function) -> set[str]:
    return inspect.signature(test.obj).parameters.keys() - _get_test_params(test).keys()


def _is_independent(test: pytest.Function) -> bool:
    if hasattr(test.obj, "hypothesis") or any(
        map(test.get_closest_marker, ("skip", "skipif", "xfail"))
    ):
        return False
    return _get_fixture_names(test) <= {
        *SHAREABLE_FIXTURES,
        *MODULE_SHAREABLE_FIXTURES,
        "tmp_path",
        "output_dir",
    }


def pytest_addoption(parser):
    parser.addoption("--serial", action="store_true", help="run one test at a time")


def pytest_pyfunc_call(pyfuncitem):
    """Run independent tests concurrently, since a single small Spark job leaves most cores idle.

    With ``-x`` or ``--maxfail``, a failure cancels the queued tests, which fall back to normal serial execution.
    """
    if pyfuncitem.config.getoption("serial", False) or not _is_independent(pyfuncitem):
        return None
    if _OUTCOME_KEY not in pyfuncitem.stash:
        get_fixture = pyfuncitem.funcargs["request"].getfixturevalue
        pending_tests = (
            test
            for test in pyfuncitem.session.items
            if _OUTCOME_KEY not in test.stash
            and test.path.is_relative_to(Path(__file__).parent)
            and (
                test.module is pyfuncitem.module
                or not _get_fixture_names(test) & MODULE_SHAREABLE_FIXTURES
            )
        )
        futures = []
        with ThreadPoolExecutor(8) as pool:
            for test in filter(_is_independent, pending_tests):
                test_dir = get_fixture("tmp_path_factory").mktemp("test")
                per_test_fixtures = {
                    "tmp_path": test_dir,
                    "output_dir": str(test_dir / "output"),
                }
                fixture_args = {
                    name: per_test_fixtures.get(name) or get_fixture(name)
                    for name in _get_fixture_names(test)
                }
                test.stash[_OUTCOME_KEY] = pool.submit(
                    test.obj, **fixture_args, **_get_test_params(test)
                )
                futures.append(test.stash[_OUTCOME_KEY])
            if pyfuncitem.config.getoption("maxfail"):
                wait(futures, return_when=FIRST_EXCEPTION)
                pool.shutdown(cancel_futures=True)
    if pyfuncitem.stash[_OUTCOME_KEY].cancelled():
        return None
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


@pytest.fixture(autouse=True)
def _request_for_the_hook(request):
    """Add ``request`` to every test's fixtures so that ``pytest_pyfunc_call`` can access it."""


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # An unusual time zone exposes any generated name or time window that is not pinned to UTC.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        # Test inputs are tiny, so the fast C1 JIT compiler is a better fit than the optimizing C2 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def golden_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("golden"), **golden.TABLES)


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward.tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
