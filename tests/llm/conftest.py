import pytest
from pyspark.sql.types import StructType


@pytest.fixture()
def empty(spark):
    def make(schema):
        return spark.createDataFrame([], StructType.fromDDL(schema))
    return make
