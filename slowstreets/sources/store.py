"""Where jobs keep intermediate and published tables.

Lineage is cut with reliable checkpoints in the cluster's shared checkpoint folder
(``spark.checkpoint.dir``). Published tables go below ``slowstreets.output.dir`` when set,
otherwise below the checkpoint folder. Only a local session without a checkpoint folder
gets a fresh private one, so that tests and single-machine runs work unconfigured.
"""

from __future__ import annotations

import contextlib
import contextvars
import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "slowstreets.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="slowstreets-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    base = checkpoint_root(spark).rstrip("/")
    return f"{base}/published"


#: Scopes open in this thread of work; jobs that run at once don't see each other's.
_SCOPES: contextvars.ContextVar[tuple[list[str], ...]] = contextvars.ContextVar("scopes", default=())


@contextlib.contextmanager
def scratch(spark: SparkSession):
    """Remove, on leaving, the checkpoint tables written inside the block.

    Use it around work whose outputs are published (and read back from the published
    table), so nothing returned still reads the removed tables."""
    made: list[str] = []
    token = _SCOPES.set((*_SCOPES.get(), made))
    try:
        yield
    finally:
        _SCOPES.reset(token)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)


def checkpoint(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise a DataFrame as Parquet in the shared checkpoint folder and continue from
    the stored copy.

    This cuts the lineage, so a lost executor recomputes from the stored table rather than
    from the start, and later stages get a columnar scan with statistics for adaptive
    planning (an RDD checkpoint would be read back row by row)."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    for made in _SCOPES.get():
        made.append(path)
    return spark.read.parquet(path)


def publish(df: DataFrame, name: str, *, partition_by=None, sort_within=None) -> DataFrame:
    """Replace the published table `name` as a whole and return it read back.

    The write is a single overwrite of a deterministic result, so a rerun after a stop
    leaves the same table."""
    spark = df.sparkSession
    path = f"{output_root(spark)}/{name}"
    writer_df = df
    if sort_within:
        writer_df = writer_df.sortWithinPartitions(*sort_within)
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can read."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def version(spark: SparkSession, path: str) -> str:
    """A text that changes when the files of a table do, from their names, sizes and times."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files, seen = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        seen.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha256(repr(sorted(seen)).encode()).hexdigest()[:16]


def table_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"
