"""File utilities for any Hadoop-compatible file system that the Spark session can access."""

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _locate(spark, path)
    _, temp_path = _locate(spark, f"{path}.{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by someone else")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's immediate subfolders."""
    fs, hadoop_path = _locate(spark, path)
    entries = fs.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def _input_uris(table: DataFrame):
    """Return the input file URIs of ``table`` as a Scala sequence that stays in the JVM."""
    array_seq = getattr(table.sparkSession._jvm, "scala.collection.immutable.ArraySeq")
    return array_seq.unsafeWrapArray(table._jdf.inputFiles())


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``[uri]`` for every file in a folder, including empty files that a scan would skip.

    The DataFrame is built from Spark's file index, inside the JVM.
    """
    uris = _input_uris(spark.read.format("binaryFile").load(folder))
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def folder_fingerprint(spark: SparkSession, folder: str) -> list[int | None]:
    """Return a fingerprint that changes when a file in a folder is added, removed or rewritten."""
    listing = spark.read.format("binaryFile").load(folder)
    file_hash = "xxhash64(substring_index(path, '/', -1), length, modificationTime)"
    return list(listing.selectExpr("count(*)", f"bit_xor({file_hash})").first())


def input_fingerprint(table: DataFrame) -> list[int]:
    """Return a fingerprint that changes when the input files of ``table`` or their sizes change."""
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaves.apply(index).computeStats().sizeInBytes()
        for index in range(leaves.size())
    )
    return [_input_uris(table).toSet().hashCode(), *sizes]


def input_files_fit_within(table: DataFrame, max_bytes: int) -> bool:
    """Return whether ``table`` is file-backed and its input files total at most ``max_bytes``."""
    # ``table.inputFiles()`` would make one Py4J call per file, but the first few usually suffice.
    uris = table._jdf.inputFiles()
    total_bytes = 0
    for uri in uris:
        fs, hadoop_path = _locate(table.sparkSession, unquote(uri))
        total_bytes += fs.getFileStatus(hadoop_path).getLen()
        if total_bytes > max_bytes:
            return False
    return bool(uris)


def read_row_group_metadata(table: DataFrame, max_files: int) -> list | None:
    """Return row group metadata from a table's Parquet footers, or None if over ``max_files``."""
    spark = table.sparkSession
    uris = table._jdf.inputFiles()
    if len(uris) > max_files:
        return None
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    row_groups = []
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for uri in uris:
        blocks = reader_class.readFooter(
            hadoop_conf, _locate(spark, unquote(uri))[1]
        ).getBlocks()
        row_groups += map(blocks.get, range(blocks.size()))
    return row_groups


class TemporaryFolder:
    """A new, randomly named folder that is removed on request or when the application exits.

    These folders are the only thing that this library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent}/{label}-{uuid4().hex}"
        self._file_system, self._handle = _locate(spark, self.path)
        self._file_system.mkdirs(self._handle)
        self._file_system.deleteOnExit(self._handle)

    def remove(self) -> None:
        """Remove the folder now, if it still exists."""
        self._file_system.delete(self._handle, True)
        self._file_system.cancelDeleteOnExit(self._handle)
