from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lotlake.operators.skew import HOT_KEY_ROWS_SETTING
from lotlake.session import build_session
from lotlake.sources.tables import Layer
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "lotlake-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # With an isolated class loader, every streaming query would recompile its generated code.
            "spark.sql.artifact.isolation.enabled": "false",
            # The default manager spawns several shell commands for every local checkpoint file.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def layer(spark: SparkSession) -> Layer:
    """Return a layer backed by an empty scratch schema."""
    return Layer.scratch(spark, "test")


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_route(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with default settings, and with a low hot-key threshold to exercise skew handling."""
    with settings(
        spark, {HOT_KEY_ROWS_SETTING: "4"} if request.param == "hot keys" else {}
    ):
        yield
