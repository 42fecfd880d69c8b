"""Read raw text as line records: ``folder``, ``file_name``, ``line_no`` (1-based) and ``line_text``.

The loaders accept lines from either the landing table or ``read_lines``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.spreading import estimate_size_bytes
from salesmart.sinks.folders import HadoopFolder
from salesmart.sinks.workspace import stash

_STRIP_CARRIAGE_RETURN_SQL = (
    r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
)


def get_folder_lines(lines_df: DataFrame, *folders: str) -> DataFrame:
    """Return the lines from the given folders, stripping the carriage return of CRLF line endings."""
    return lines_df.filter(F.col("folder").isin(*folders)).withColumn(
        "line_text", F.expr(_STRIP_CARRIAGE_RETURN_SQL)
    )


def get_data_lines(lines_df: DataFrame, folder: str) -> DataFrame:
    """Return a folder's non-empty lines, skipping each file's header."""
    return get_folder_lines(lines_df, folder).filter("line_no > 1 AND line_text != ''")


def get_file_text(lines_df: DataFrame, folder: str, file_name: str) -> DataFrame:
    """Return one row with a file's full text in ``value``, for config files that must be parsed whole."""
    sorted_lines = F.array_sort(F.collect_list(F.struct("line_no", "line_text")))
    return (
        get_folder_lines(lines_df, folder)
        .filter(F.col("file_name") == file_name)
        .agg(F.array_join(sorted_lines["line_text"], "\n").alias("value"))
    )


def source_file_name() -> Column:
    """Return each row's source file name, reversing the percent-encoding applied by ``write_named_files``."""
    stored_name_sql = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    prefix_decoded_sql = (
        f"regexp_replace(regexp_replace({stored_name_sql}, '^%2E', '.'), '^%5F', '_')"
    )
    return F.expr(
        f"replace(replace(replace({prefix_decoded_sql}, '%3A', ':'), '%2F', '/'), '%25', '%')"
    )


def read_files_with_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's non-empty lines as ``file_name``, ``line_text``, ``line_order`` and ``is_header``.

    LF is the only line separator, and line 1 is always treated as the header. Lines are numbered
    within each file split; the resulting shuffle also consolidates small files into fewer partitions.
    """
    raw_df = spark.read.text(folder, lineSep="\n")
    if estimate_size_bytes(raw_df) == 0 and any(
        subfolder.name[0] not in "._"
        for subfolder in HadoopFolder(spark, folder).subfolders()
    ):
        raise ValueError(f"{folder} holds only folders; name the one with the files")
    is_staging_file = F.col("_metadata.file_name").endswith(".parquet")
    content = F.when(
        is_staging_file, F.raise_error(F.lit(f"{folder} is still being written"))
    ).otherwise(F.col("value"))
    split_line_no = F.row_number().over(
        Window.partitionBy("file_name", "split").orderBy("serial")
    )
    return (
        raw_df.select(
            source_file_name().alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.make_valid_utf8(content).alias("line_text"),
        )
        .withColumns(
            {"place": split_line_no, "line_text": F.expr(_STRIP_CARRIAGE_RETURN_SQL)}
        )
        .filter("line_text != ''")
        .selectExpr(
            "file_name",
            "line_text",
            "(split, place) AS line_order",
            "split = 0 AND place = 1 AS is_header",
        )
    )


def read_lines(
    spark: SparkSession, root: str, encodings: Mapping[str, str]
) -> DataFrame:
    """Read the text files of each folder in ``encodings`` as numbered lines, using that folder's encoding.

    A folder's files are ``<root>/<folder>/*``, or the single file ``<root>/<folder>.<extension>``.
    Large files are read in splits, so line numbers are offset by the line counts of the preceding splits.
    """
    parent = F.expr(
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    folder = F.when(parent.isin(*encodings), parent).otherwise(
        F.substring_index("_metadata.file_name", ".", 1)
    )
    line_text = F.make_valid_utf8("value")
    for name, encoding in encodings.items():
        if encoding != "UTF-8":
            line_text = F.when(
                folder == name, F.decode(F.col("value").cast("binary"), encoding)
            ).otherwise(line_text)
    lines_df = stash(
        spark.read.text(root, lineSep="\n", recursiveFileLookup=True)
        .filter(folder.isin(*encodings))
        .select(
            folder.alias("folder"),
            source_file_name().alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            line_text.alias("line_text"),
        )
    )
    split_keys = ["folder", "file_name", "split"]
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("folder", "file_name").orderBy("split")
    )
    offsets_df = stash(
        lines_df.groupBy(split_keys)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            *split_keys, (cumulative_line_count - F.col("last_serial")).alias("shift")
        )
    )
    return lines_df.join(offsets_df, split_keys).selectExpr(
        "folder", "file_name", "serial + shift AS line_no", "line_text"
    )
