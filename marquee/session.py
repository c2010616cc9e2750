"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Infobox scrapes may repeat a key inside one object; the last occurrence
# counts, as in a JSON object read into a dictionary.
VARIANT_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


# Where this process wrote the tables that ``materialize`` returned.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Let ``parse_json`` keep the last value of a repeated key instead of failing."""
    spark.conf.set(VARIANT_DUPLICATE_KEYS, "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without that setting (a test or a laptop run) gets a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="marquee-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a fresh folder under the checkpoint root for one run of one job; writing to it makes it."""
    return f"{checkpoint_root(spark)}/marquee/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table in a folder of parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_glob(tables_dir: str, name: str) -> str:
    """A glob naming one table's file; a file stream source needs a folder or a glob."""
    return f"{tables_dir.rstrip('/')}/{name}[.]parquet"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a parquet table in a fresh folder of the shared checkpoint root and read it back.

    Cuts the lineage like a checkpoint, so lost executors never recompute
    the plan behind it, but computes that plan only once (a reliable RDD
    checkpoint of an unpersisted DataFrame computes it twice) and stores it
    columnar, so later reads prune columns.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.mode("overwrite").parquet(path)
    table = df.sparkSession.read.parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``materialize`` returned, once nothing will read them again."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
