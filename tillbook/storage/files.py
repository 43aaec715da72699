"""File utilities built on the Hadoop FileSystem API, so paths resolve as in `spark.read`."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Check whether `path` is a directory. The path must exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_visible_names(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield entry names in `directory`, if it exists, except hidden ones that Spark ignores."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if file_system.exists(hadoop_path):
        names = (
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )
        yield from (name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(
            f"{path} could not be created; is another run writing here?"
        )


def move_and_overwrite(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within the same file system, overwriting `target` if it exists."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, source_path = resolve_hadoop_path(spark, source)
    target_path = file_system.makeQualified(hadoop.Path(target))
    # A plain rename overwrites on local disks and some stores. HDFS requires the OVERWRITE option.
    if not file_system.rename(source_path, target_path):
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(file_system.makeQualified(source_path), target_path, options)
