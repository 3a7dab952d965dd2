"""Shared pytest fixtures and hooks."""

from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature

import pytest

from grantlens import build_session
from tests import organisations
from tests.support import get_sample_tables_dir

_FUTURE_KEY = pytest.StashKey[Future]()

# C1-only JIT compilation and the parallel GC are the fastest choice for many short jobs.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xms3g "
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark():
    """A local session in a daylight saving time zone. Results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """A session with automatic broadcasts and partition coalescing disabled, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.grantlens.broadcastLimitBytes", "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Input directory for a small organisation with many edge-case rows."""
    return organisations.write(
        tmp_path_factory.mktemp("awkward"), organisations.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def tidy(tmp_path_factory):
    """Input directory for an organisation small enough to audit by hand."""
    return organisations.write(
        tmp_path_factory.mktemp("tidy"), organisations.make_clean_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Input directory in which every table is empty."""
    return organisations.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(organisations.TABLES, [])
    )


@pytest.fixture(scope="session")
def folders(awkward, empty):
    """Input directories used by most job tests, keyed by dataset name."""
    return {
        "odd rows": awkward,
        "sample": get_sample_tables_dir("sf0.01"),
        "empty": empty,
    }


def pytest_pyfunc_call(pyfuncitem):
    """Run a module's ``side_by_side`` tests concurrently when the first is reached, and report each in order.

    Jobs on tiny tables spend most of their time waiting, so this is several times faster. Marked tests
    may use their parametrized arguments, ``tmp_path``, and module- or session-scoped fixtures.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _FUTURE_KEY not in pyfuncitem.stash:
        with ThreadPoolExecutor(8) as pool:
            for item in pyfuncitem.session.items:
                if item.parent is pyfuncitem.parent and item.get_closest_marker(
                    "side_by_side"
                ):
                    arguments = _resolve_test_arguments(
                        item, pyfuncitem._request.getfixturevalue
                    )
                    item.stash[_FUTURE_KEY] = pool.submit(item.obj, **arguments)
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True


def _resolve_test_arguments(item, get_fixture):
    params = dict(item.callspec.params) if hasattr(item, "callspec") else {}
    params["tmp_path"] = get_fixture("tmp_path_factory").mktemp("case")
    return {
        name: params[name] if name in params else get_fixture(name)
        for name in signature(item.obj).parameters
    }
