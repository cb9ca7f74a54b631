"""Utilities for Spark's configured file system and for scratch storage shared by all executors."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

OUTPUT_ROOT_CONF = "spark.creditloom.outputDir"

Store = Callable[[DataFrame], DataFrame]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves to the same location on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_first_file_name(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first data file found at or under ``path``, if any, without a full listing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return None


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the first data file at ``path`` is not Spark output, to avoid overwriting a mistyped path."""
    file_name = find_first_file_name(spark, path)
    if file_name and not file_name.startswith("part-"):
        raise FileExistsError(
            f"{path} holds {file_name}, which is not the output of an earlier run."
        )


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file from the driver."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into driver memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


class FolderTracker:
    """Track the folders a writer creates during this run, so that it can only delete those."""

    def __init__(self):
        self._paths: set[str] = set()

    def make(self, spark: SparkSession, path: str) -> None:
        """Create and track a folder. Pre-existing folders are not tracked."""
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        if not fs.exists(hadoop_path):
            fs.mkdirs(hadoop_path)
            self._paths.add(path)

    def remove(self, spark: SparkSession, is_obsolete: Callable[[str], bool]) -> None:
        """Delete the tracked folders that match ``is_obsolete``."""
        for path in sorted(filter(is_obsolete, self._paths)):
            fs, hadoop_path = _resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` or the context's checkpoint folder.

    If neither is set, local sessions fall back to a temporary folder and other sessions raise an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="creditloom-"))
    return sc.getCheckpointDir()


def _make_unique_path(spark: SparkSession, prefix: str, root: str | None = None) -> str:
    root = root or f"{get_shared_folder(spark).rstrip('/')}/creditloom"
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def new_output_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path for persistent job output, under ``OUTPUT_ROOT_CONF`` if set or else the shared folder."""
    folder = _make_unique_path(spark, job_name, spark.conf.get(OUTPUT_ROOT_CONF, None))
    logger.info("%s writes to %s", job_name, folder)
    return folder


def new_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    folder = _make_unique_path(spark, "scratch")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def _materialize_to_parquet(df: DataFrame, folder: str, **options: str) -> DataFrame:
    df.write.mode("append").options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so multi-pass algorithms compute it only once.

    Unlike a cache, the table survives executor loss, and later scans benefit from column pruning.
    ``options`` are passed to the Parquet writer.
    """
    return _materialize_to_parquet(df, new_scratch_folder(df.sparkSession), **options)


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder and delete it when the context exits."""
    folder = new_scratch_folder(spark)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``materialize`` function whose tables are deleted on exit, so final results must not depend on them."""
    with working_folder(spark) as folder:
        yield lambda df: _materialize_to_parquet(df, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def setting_in_force(spark: SparkSession, conf_key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config, restoring its previous value or unsetting it on exit."""
    previous_value = spark.conf.get(conf_key, None)
    spark.conf.set(conf_key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, previous_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files after each action, rather than at garbage collection."""
    return setting_in_force(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def enable_checkpoints(spark: SparkSession) -> None:
    """Enable reliable checkpoints in the shared folder, so Spark's iterative algorithms can truncate lineage."""
    folder = get_shared_folder(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
