"""Where jobs write, and how they write safely.

Jobs write to shared storage (HDFS, object stores or a shared mount), never a
machine-local temporary folder. The root for job outputs is looked up in one
order on every master: the folder named by ``credkit.output.dir``, the shared
folder the cluster names in ``spark.checkpoint.dir``, then a folder under the
session's warehouse. Output writes are all-or-nothing: Spark's commit protocol
publishes a folder together with its ``_SUCCESS`` marker.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "credkit.output.dir"
_tables_dirs: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate data: the cluster's checkpoint folder, else one under the warehouse."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_credkit"


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``credkit.output.dir`` or a folder beside the checkpoints."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark) + "/credkit-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the output root."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed output (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_output(
    df: DataFrame,
    path: str,
    *,
    fmt: str = "parquet",
    overwrite: bool = False,
    options: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` to ``path`` as one committed output.

    An existing folder is never replaced unless ``overwrite`` is asked for
    (``FileExistsError`` otherwise), with one exception: the remains of a
    stopped attempt, a folder that holds nothing but Spark's ``_temporary``
    folder, are written over, so a rerun after a stop produces the same table.
    """
    spark = df.sparkSession
    exists = path_exists(spark, path)
    if exists and not overwrite and set(list_children(spark, path)) - {"_temporary"}:
        raise FileExistsError(f"output exists: {path}; pass overwrite=True to replace it")
    writer = df.write.mode("overwrite" if exists else "errorifexists").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_tables(tables: dict[str, DataFrame], folder: str, *, overwrite: bool = False) -> None:
    """Write tables that belong together, each as ``<folder>/<name>``, and mark the folder complete at the end.

    After a stop at any point a rerun in the same folder writes what is
    missing. ``FileExistsError`` if all tables are there, unless ``overwrite``.
    """
    spark = next(iter(tables.values())).sparkSession
    missing = [name for name in tables if overwrite or not is_complete(spark, f"{folder}/{name}")]
    if not missing and is_complete(spark, folder):
        raise FileExistsError(f"all tables exist under {folder}; pass overwrite=True to replace them")
    for name in missing:
        write_output(tables[name], f"{folder}/{name}", overwrite=overwrite)
    fs, marker = _fs_path(spark, f"{folder}/_SUCCESS")
    fs.create(marker, True).close()


def tables_dir(spark: SparkSession) -> str:
    """This application's own folder for materialized tables; removed when the application ends."""
    app = spark.sparkContext.applicationId
    if app not in _tables_dirs:
        path = f"{checkpoint_dir(spark)}/credkit-tables/{uuid.uuid4().hex}"
        fs, hpath = _fs_path(spark, path)
        _tables_dirs[app] = path

        def remove() -> None:
            try:
                fs.delete(hpath, True)
            except Exception as e:  # the JVM may have ended first; the checkpoint folder's retention then applies
                print(f"left {path}: {type(e).__name__}")

        atexit.register(remove)
    return _tables_dirs[app]


def checkpointed(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage: later steps see exactly the rows that were written
    (for example offsets computed from partition sizes stored as columns), and
    a lost executor re-reads the table instead of recomputing it, possibly
    differently. Spark also knows the size of a written table, so it picks
    broadcast or shuffled joins itself. The table goes when the application ends.
    """
    spark = df.sparkSession
    path = f"{tables_dir(spark)}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
