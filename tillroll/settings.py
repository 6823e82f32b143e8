"""Performance tuning settings, read from the Spark session. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration property."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if it is unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Broadcast threshold: the maximum measured size of a lookup table to broadcast.
BROADCAST_BYTES = Setting("spark.tillroll.broadcastBytes", 32 << 20)

# Maximum rows per join key that one shuffle join task handles before the key is salted.
ROWS_PER_SALT = Setting("spark.tillroll.rowsPerSalt", 500_000)

# Size of the order ID range in each partition of a merged table (about 25 MB of clean orders).
IDS_PER_BLOCK = Setting("spark.tillroll.idsPerBlock", 1 << 20)
