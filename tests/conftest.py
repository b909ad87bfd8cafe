import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from rowtide.scaling.slices import MIN_SLICE_ROWS_CONF
from rowtide.session import build_session
from tests.awkward_data import write_corrupted_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, so these settings keep per-job overhead low.
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Lower the minimum slice size so that even small groups are split across tasks."""
    spark.conf.set(MIN_SLICE_ROWS_CONF, "4")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_CONF)


@pytest.fixture(scope="session")
def shop_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_shop_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(shop_dir, tmp_path_factory) -> str:
    return write_corrupted_copy(shop_dir, str(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session", autouse=True)
def running_plans(request) -> Iterator[dict[Callable, Future[pa.Table]]]:
    """Start the plans that the selected tests need in the background, so they run concurrently with other tests."""
    plans = [
        item.callspec.params["plan"]
        for item in request.session.items
        if "awkward_result" in item.fixturenames
    ]
    spark, data_dir = (
        map(request.getfixturevalue, ("spark", "awkward_dir"))
        if plans
        else (None, None)
    )

    def run_plan(plan: Callable) -> pa.Table:
        session = spark.newSession()
        session.conf.set(MIN_SLICE_ROWS_CONF, "40")
        return plan(session, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {plan: pool.submit(run_plan, plan) for plan in dict.fromkeys(plans)}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def awkward_result(plan, running_plans) -> pa.Table:
    """Return the result of the test's ``plan`` on the corrupted dataset, with skewed groups split into slices."""
    return running_plans[plan].result()
