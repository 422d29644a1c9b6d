"""Session settings the jobs rely on for speed at scale.

Geometry tests compile to long arithmetic expressions. The JVM does not JIT-compile
generated methods above 8000 bytes of bytecode, so such a method would run interpreted;
with ``hugeMethodLimit`` at 8000 Spark falls back to per-expression code for it instead,
which is compiled. Adaptive execution re-plans joins from runtime sizes (broadcasting a
side only when it is measured small) and splits skewed join partitions, which dense map
cells produce. Sizes guessed before a run don't count: they come from compressed files, and
leave out that rows are copied to the grid cells they touch, so a side that seems small can
hold hundreds of megabytes, all of which pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

# Values that count as "not chosen by the user" and may be replaced.
_DEFAULTS = {"spark.sql.codegen.hugeMethodLimit": "65535"}


#: Rows sent to a Python worker at once. Ten times as many, Spark's default, are some 20 MB of usual texts.
_BATCH, _DEFAULT_ROWS, TEXT_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000", "1000"

_GUESSED, _MEASURED = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"


def tune(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings where the session still has Spark's defaults."""
    for key, value in RECOMMENDED.items():
        current = spark.conf.get(key, None)
        if current is None or current == _DEFAULTS.get(key):
            spark.conf.set(key, value)
    limit = spark.conf.get(_GUESSED)
    if limit == "10485760b" and spark.conf.get("spark.sql.adaptive.enabled") == "true":
        if spark.conf.get(_MEASURED, None) is None:
            spark.conf.set(_MEASURED, limit)
        spark.conf.set(_GUESSED, "-1")
    return spark


def tune_for_texts(spark: SparkSession) -> None:
    """Send texts to Python workers in small batches, unless the user chose their size. Both
    the executor and its workers hold a whole batch, several times over."""
    if spark.conf.get(_BATCH) == _DEFAULT_ROWS:
        spark.conf.set(_BATCH, TEXT_ROWS)
