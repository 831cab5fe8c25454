"""Test helpers for running queries on Parquet tables and comparing results."""

import math
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.plans import limits
from millrace.plans.batches import create_small_dataframe
from millrace.sources.tables import SCHEMAS, read_table

# Lower the thresholds so small inputs trigger the plans for hot keys and large tables.
_HOT_KEY_CONF = {
    limits.HOT_KEY_ROWS.setting: 12,
    limits.MAX_KEY_ROWS.setting: 12,
    limits.MAX_COLLECTED_ROWS.setting: 0,
    limits.MODELS_PER_PASS.setting: 3,
    limits.STRIP_PIXELS.setting: 60,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
_NO_BROADCAST_CONF = {
    limits.MAX_LISTED_HOT_KEYS.setting: 0,
    limits.MAX_BROADCAST_BYTES.setting: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
PLAN_CONFS = {
    "usual": {},
    "hot": _HOT_KEY_CONF,
    "huge": {**_HOT_KEY_CONF, **_NO_BROADCAST_CONF},
}
CASES = [
    ("sample", "usual"),
    ("empty", "usual"),
    *(("awkward", plan) for plan in PLAN_CONFS),
]


class Tables:
    """A directory of Parquet tables that can be queried from both Spark and DuckDB."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = str(folder)
        self.duck = duckdb.connect()
        for name in SCHEMAS:
            self.duck.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")

    @classmethod
    def write(cls, spark, folder, rows_by_table):
        for name, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            records = [
                dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
            )
        return cls(spark, folder)

    def read(self, name):
        return read_table(self.spark, self.folder, name)

    def run(self, query):
        return query(self.spark, self.folder)

    def sql(self, query):
        return self.duck.execute(query).fetchall()

    def assert_matches(self, result_df, sql):
        expected = self.duck.cursor().execute(sql)
        assert result_df.columns == [column[0] for column in expected.description]
        assert_same_rows(result_df.collect(), expected.fetchall())


def table(spark, schema, rows, num_partitions=3):
    """Create a repartitioned DataFrame; ``schema`` may also be a table name in ``SCHEMAS``."""
    return create_small_dataframe(spark, rows, SCHEMAS.get(schema, schema)).repartition(
        num_partitions
    )


def write_files(folder, contents):
    """Write a mapping of file names to text or bytes under ``folder`` and return its path."""
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def assert_same_rows(actual, expected):
    """Assert rows are equal, ignoring order. Only floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _alike(
            got, wanted
        ), f"{got} != {wanted} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def simulate_executor_loss(spark):
    """Unregister all shuffle outputs and drop all cached blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return "(" + ",".join(map(_sort_key, value)) + ")"
    return f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)


def _alike(got, wanted):
    if type(got) is not type(wanted):
        return False
    if isinstance(got, tuple):
        return len(got) == len(wanted) and all(map(_alike, got, wanted))
    if isinstance(got, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted
