import pytest


@pytest.fixture
def small_batches(spark):
    """Python tasks get a few rows at a time, so that what they hold spans several batches."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(name, 16)
    yield
    spark.conf.unset(name)
