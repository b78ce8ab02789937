"""Tables that cut a job into restartable steps.

They are written under the shared folder that the cluster names in
``spark.checkpoint.dir``, so a lost executor costs only the tasks it ran: no
step before the last written table is computed again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopstar.session import checkpoint_dir


class Scratch:
    """A fresh folder for the intermediate tables of one job."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{checkpoint_dir(spark)}/steps-{uuid.uuid4().hex}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """The same rows, read back from a table written now."""
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, name: str) -> None:
        """Deletes one table that this object wrote and that no later step reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
