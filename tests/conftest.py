import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from hearthplan.jobs import discover_jobs
from hearthplan.session import build_session
from hearthplan.sources.scratch import temporary_scratch
from hearthplan.sources.warehouse import Warehouse
from tests.support import LARGE_SCALE_SETTINGS, new_session
from tests.tables import EdgeCaseTables, write_tables


@pytest.fixture(scope="session")
def shared_spark(tmp_path_factory):
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            # The optimizing JIT compiler is not worth its overhead for thousands of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@pytest.fixture
def spark(shared_spark):
    with temporary_scratch(shared_spark):
        yield shared_spark


@pytest.fixture
def strained(spark):
    """Return a session that forces small inputs through the large-scale code paths."""
    return new_session(spark, LARGE_SCALE_SETTINGS)


@pytest.fixture(params=["spark", "strained"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the input folders for end-to-end job tests, keyed by dataset name."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return {
        "supplied": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **EdgeCaseTables(seed=1).all()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def job_runs(request, shared_spark, folders):
    """Run each job the selected tests need, once per dataset. The edge-case dataset uses large-scale settings.

    Small jobs spend most of their time in query planning, so several run concurrently alongside the other tests.
    """

    def run_job(job, tables):
        spark = new_session(
            shared_spark, LARGE_SCALE_SETTINGS if tables == "odd" else None
        )
        with temporary_scratch(spark):
            return discover_jobs()[job](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    unique_cases = dict.fromkeys((case["job"], case["tables"]) for case in cases)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_job, *case) for case in unique_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job_runs, job, tables):
    """Return the output of ``job`` on the ``tables`` dataset as an Arrow table."""
    return job_runs[job, tables].result()


@pytest.fixture
def data_dir(folders, tables):
    return folders[tables]
