"""Parquet tables partitioned by run, so a rerun overwrites only its own partition."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tabforge.sources.storage import Folder

RUN_ID = "run_id"


def replace_partitions(
    df: DataFrame, folder: Folder, *partition_by: str, file_format: str = "parquet"
) -> None:
    """Overwrite the partitions present in ``df``, leaving all others unchanged."""
    folder.create()
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).save(folder.path, file_format)


@dataclass(frozen=True)
class RunZone:
    """A table partitioned by run_id, which must be a string column in its schema."""

    folder: Folder
    schema: StructType

    def write_runs(self, df: DataFrame) -> None:
        """Overwrite every run present in ``df`` in a single job."""
        replace_partitions(df, self.folder, RUN_ID)

    def replace_run(self, run_id: str, df: DataFrame) -> None:
        """Overwrite one run's partition, even if ``df`` is empty."""
        self.folder.partition(RUN_ID, run_id).write_table(df.drop(RUN_ID))

    def read(self) -> DataFrame:
        """Read all runs. Filters on run_id benefit from partition pruning."""
        return self.folder.read_table(self.schema, RUN_ID)
