"""Size thresholds for choosing between a direct plan and a partitioned one. They never affect results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer setting, read from the Spark session."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default if it is unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# A group with more rows than this is never sorted or buffered by a single task.
MAX_GROUP_ROWS = IntSetting("spark.cellfade.maxGroupRows", 250_000)
# A lookup table with more rows than this is never broadcast.
MAX_BROADCAST_ROWS = IntSetting("spark.cellfade.maxBroadcastRows", 250_000)
# A CSV file larger than this is parsed by several tasks.
CSV_BLOCK_BYTES = IntSetting("spark.cellfade.csvBlockBytes", 4 * 1024 * 1024)
# Maximum number of small files passed to Spark's reader by path. Above this, tasks read the listed files directly.
MAX_NAMED_FILES = IntSetting("spark.cellfade.maxNamedFiles", 10_000)
