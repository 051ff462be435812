"""Read, write and parse headerless, ``::``-delimited rating and catalogue files.

Lines are represented as ``[file_name, raw_line]``. An input file is either a plain file or, if it
was written in parallel, a partition directory ``file_name=<name>`` of part files. ``file_name`` is
the path relative to the input folder, so files with the same name in different subfolders are
distinct.
"""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from halfstar.functions.text import (
    DELIMITER,
    percent_decode,
    replace_delimiter,
    split_fixed,
)
from halfstar.operators.partitioning import get_shuffle_partitions
from halfstar.storage import files

# Valid field formats, with optional surrounding spaces. A cast alone would accept signs and NaN.
_ID_PATTERN = r" *+[0-9]{1,18} *+"
_RATING_PATTERN = r" *+0*(?:0\.50*|[1-4](?:\.[05]0*)?|5(?:\.0+)?) *+"
_TIMESTAMP_PATTERN = r" *+[0-9]{1,10} *+"

# The fields of a rating line in order, as (name, type, pattern).
RATING_FIELDS = (
    ("user_id", "long", _ID_PATTERN),
    ("movie_id", "long", _ID_PATTERN),
    ("rating", "double", _RATING_PATTERN),
    ("ts", "long", _TIMESTAMP_PATTERN),
)
_RATING_LINE_PATTERN = rf"(?:{DELIMITER}|\t)".join(
    pattern for _, _, pattern in RATING_FIELDS
)

# Spark's partition directory names for output partitioned by file_name.
_PARTITION_PREFIX = "file_name="
_DEFAULT_PARTITION = "file_name=__HIVE_DEFAULT_PARTITION__"

_SCHEME_AND_HOST_PATTERN = r"^[^/]*(?://[^/]*)?+"
_BYTE_ORDER_MARK = "\ufeff"

# Without this, a file stream skips files that are a week older than the newest one it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all UTF-8 text files in a folder as ``[file_name, raw_line]``."""
    return _load_lines(spark, spark.read, folder)


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming version of ``read_lines``. Each file is processed once."""
    return _load_lines(
        spark, spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS), folder
    )


def _load_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    # Derive file names from paths, because partition discovery would silently skip plain files
    # located next to partition directories.
    text_df = (
        reader.schema("value string").option("recursiveFileLookup", "true").text(folder)
    )
    depth = (
        re.sub(_SCHEME_AND_HOST_PATTERN, "", files.qualify_path(spark, folder))
        .rstrip("/")
        .count("/")
    )
    subfolder_pattern = rf"{_SCHEME_AND_HOST_PATTERN}(?:/[^/]++){{{depth}}}/((?:(?!{_PARTITION_PREFIX})[^/]++/)*+)"
    subfolders = percent_decode(
        F.regexp_extract("_metadata.file_path", subfolder_pattern, 1)
    )
    parent = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    # Partition values are escaped twice: by the writer, and again as part of a URI.
    escaped = F.substr(parent, F.lit(len(_PARTITION_PREFIX) + 1))
    name = (
        F.when(
            ~parent.startswith(_PARTITION_PREFIX),
            percent_decode(F.col("_metadata.file_name")),
        )
        .when(parent == _DEFAULT_PARTITION, "")
        .when(parent.contains("%"), percent_decode(percent_decode(escaped)))
        .otherwise(escaped)
    )
    return text_df.select(F.concat(subfolders, name), "value").toDF(
        "file_name", "raw_line"
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Append ``[file_name, raw_line]`` to a folder as part files, partitioned by ``file_name``.

    Readers strip a byte order mark (BOM) at the start of a file. Lines that start with a BOM are
    therefore written to separate part files, which begin with an extra BOM for the reader to strip.
    """
    lines = lines.select("file_name", "raw_line")
    has_bom = F.col("raw_line").startswith(_BYTE_ORDER_MARK)
    plain_lines = lines.filter(~has_bom).hint("rebalance", "file_name")

    n_tasks = get_shuffle_partitions(lines.sparkSession)
    is_first = (
        F.row_number().over(Window.partitionBy("file_name", "task").orderBy("raw_line"))
        == 1
    )
    bom_prefix = F.when(is_first, _BYTE_ORDER_MARK).otherwise("")
    bom_lines = (
        lines.filter(has_bom)
        .withColumn("task", F.pmod(F.hash("file_name", "raw_line"), F.lit(n_tasks)))
        .repartitionById(n_tasks, "task")
        .select("file_name", F.concat(bom_prefix, "raw_line"))
    )
    for df in (plain_lines, bom_lines):
        df.write.mode("append").partitionBy("file_name").text(folder)


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _split_rating_fields() -> Column:
    return F.split(replace_delimiter("raw_line"), "\t")


def parse_rating_lines(lines: DataFrame, keep_raw_line: bool = False) -> DataFrame:
    """Parse valid lines into ``user_id, movie_id, rating, ts``, optionally keeping ``raw_line``.

    A valid line has exactly these four fields, separated by ``::`` or tabs.
    """
    fields = _split_rating_fields()
    typed_columns = {
        name: F.get(fields, index).try_cast(data_type)
        for index, (name, data_type, _) in enumerate(RATING_FIELDS)
    }
    parsed = lines.filter(
        _full_match(F.col("raw_line"), _RATING_LINE_PATTERN)
    ).withColumns(typed_columns)
    return parsed if keep_raw_line else parsed.drop("raw_line")


def find_invalid_rating_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``parse_rating_lines`` rejects, with the first matching ``reason``."""
    fields = _split_rating_fields()
    reason = F.when(F.trim("raw_line") == "", "blank line").when(
        F.size(fields) != len(RATING_FIELDS), "wrong number of fields"
    )
    for index, (name, _, pattern) in enumerate(RATING_FIELDS):
        reason = reason.when(~_full_match(F.get(fields, index), pattern), f"bad {name}")
    return lines.filter(
        ~_full_match(F.col("raw_line"), _RATING_LINE_PATTERN)
    ).withColumn("reason", reason)


def format_rating_lines(ratings: DataFrame) -> DataFrame:
    """Serialize each rating to ``raw_line``, setting ``reason`` if the row can't round-trip.

    Numbers use plain, unpadded notation, with ratings such as ``4`` or ``3.5``.
    """
    string_columns = {name: F.col(name).cast("string") for name, _, _ in RATING_FIELDS}
    integer_rating = F.col("rating").try_cast("int").cast("string")
    string_columns["rating"] = F.when(
        F.col("rating") % 1 == 0, integer_rating
    ).otherwise(string_columns["rating"])
    reasons = (
        F.when(F.isnull(name), f"missing {name}").when(
            ~F.coalesce(_full_match(string_columns[name], pattern), F.lit(False)),
            f"bad {name}",
        )
        for name, _, pattern in RATING_FIELDS
    )
    line = F.concat_ws(DELIMITER, *string_columns.values())
    return ratings.withColumns({"raw_line": line, "reason": F.coalesce(*reasons)})


def format_movie_lines(movies: DataFrame) -> DataFrame:
    """Serialize movies like ``format_rating_lines``. Strings are unchanged; nulls become empty."""
    id_text = F.col("movie_id").cast("string")
    title, genres = (F.coalesce(name, F.lit("")) for name in ("title", "genres"))
    line = F.concat_ws(DELIMITER, id_text, title, genres)
    reason = (
        F.when(id_text.isNull() | ~_full_match(id_text, _ID_PATTERN), "bad movie_id")
        .when(
            F.concat(title, F.lit(DELIMITER[0])).contains(DELIMITER),
            "delimiter in title",
        )
        .when(line.rlike(r"[\r\n]"), "line break in text")
    )
    return movies.withColumns({"raw_line": line, "reason": reason})


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Add ``movie_id, title, genres`` to every line. The id is null if it isn't a plain number.

    Quotes are treated literally, strings aren't trimmed, and ``genres`` keeps any extra delimiters.
    """
    id_text, title, genres = split_fixed("raw_line", 3)
    movie_id = F.when(_full_match(id_text, _ID_PATTERN), id_text.try_cast("long"))
    return lines.withColumns({"movie_id": movie_id, "title": title, "genres": genres})


def find_invalid_movie_lines(lines: DataFrame) -> DataFrame:
    """Return the catalogue lines that have no valid id, with a ``reason``."""
    reason = F.when(F.trim("raw_line") == "", "blank line").otherwise("bad movie_id")
    invalid_df = parse_movie_lines(lines).filter("movie_id IS NULL")
    return invalid_df.select(*lines.columns, reason.alias("reason"))
