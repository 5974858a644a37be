import pytest

from tests.support import settings


@pytest.fixture(scope="package")
def spark(spark):
    """Use fewer partitions to reduce task overhead on the small tables in these tests."""
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        },
    ):
        yield spark
