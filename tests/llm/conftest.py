from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tierline.session import settings


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that even small inputs are spread across shuffle partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
