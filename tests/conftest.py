import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import awkward
from tests.builders import RATE_DATE, RATES_XML, make_df
from vacancyflow import schemas
from vacancyflow.operators.rates import get_rates_for_date
from vacancyflow.operators.skew import BROADCAST_BYTES_SETTING
from vacancyflow.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        "-XX:+UseParallelGC",
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        f"-Dderby.system.home={tmp_dir}",
    ]
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(java_options),
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = local_session("*", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_data_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def rates(spark) -> DataFrame:
    return get_rates_for_date(
        make_df(
            spark, [{"rate_date": RATE_DATE, "body": RATES_XML}], schemas.RATE_DOCUMENTS
        )
    )


@pytest.fixture
def little_broadcast_room(spark) -> Iterator[None]:
    """Lower the broadcast threshold so that small lookup tables are treated as too large to broadcast."""
    spark.conf.set(BROADCAST_BYTES_SETTING, "300")
    yield
    spark.conf.unset(BROADCAST_BYTES_SETTING)
