"""Size thresholds for selecting a query plan. They affect execution only, never the result."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ConfigurableLimit:
    """An integer limit that can be configured per session, for example with ``--conf``."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the DataFrame's session, or the default if unset."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Approximate row count at which a key that would cause a straggler is split across tasks.
HOT_KEY_ROWS = ConfigurableLimit("spark.millrace.hotKeyRows", 250_000)

# Approximate row count at which a key is split even if it is a small fraction of its table.
MAX_KEY_ROWS = ConfigurableLimit("spark.millrace.maxKeyRows", 2_000_000)

# Maximum number of hot keys to inline in the query plan; larger sets are staged in a table.
MAX_LISTED_HOT_KEYS = ConfigurableLimit("spark.millrace.listedHotKeys", 10_000)

# Approximate maximum rows per range partition in a sort, with one task per partition.
ROWS_PER_RANGE_PARTITION = ConfigurableLimit("spark.millrace.rangeRows", 500_000)

# Maximum measured size of the broadcast side of a join.
MAX_BROADCAST_BYTES = ConfigurableLimit("spark.millrace.broadcastBytes", 32 << 20)

# Maximum aggregate rows that k-means collects directly to the driver, either as a histogram of
# points or as per-task partial sums.
MAX_COLLECTED_ROWS = ConfigurableLimit("spark.millrace.collectedRows", 20_000)

# Number of independent k-means models trained in each pass over the data.
MODELS_PER_PASS = ConfigurableLimit("spark.millrace.modelsPerPass", 4_096)

# Approximate pixels per strip. Images are edited and compressed in strips of complete rows.
STRIP_PIXELS = ConfigurableLimit("spark.millrace.stripPixels", 1 << 18)

# Approximate maximum bytes of input files per streaming micro-batch.
BATCH_BYTES = ConfigurableLimit("spark.millrace.batchBytes", 16 << 30)
