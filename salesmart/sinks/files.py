"""Write text files with custom file names, such as one price file per symbol.

Spark's writers generate their own file names, so these files are written directly by the executors.
They access storage through PyArrow, which reads its credentials from the environment.
"""

import itertools
import sys
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.sinks.folders import HadoopFolder

# Pickle the task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEGMENT_SCHEMA = "file_name string, part int, batch long, content binary"


def write_named_files(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_dir: str,
    line_col: Column | str = "line_text",
    header: str | None = None,
    encoding: str = "UTF-8",
) -> None:
    """Overwrite ``output_dir`` with one file per ``file_name``, containing ``line_col`` sorted by ``order_by``.

    Rows are range-partitioned so that a large file is spread across tasks, then sorted, encoded and
    staged in the folder as segments. A second step concatenates the segments. Each file is written
    atomically, and task retries are idempotent. Characters that are invalid in a file name are
    percent-encoded, as is a leading ``.`` or ``_``, which would hide the file from Spark.
    """
    spark = df.sparkSession
    target = HadoopFolder(df.sparkSession, output_dir)
    header_bytes = b"" if header is None else f"{header}\n".encode(encoding)
    escaped_name_sql = (
        "replace(replace(replace(file_name, '%', '%25'), '/', '%2F'), ':', '%3A')"
    )
    (
        df.repartitionByRange("file_name", *order_by)
        .sortWithinPartitions("file_name", *order_by)
        .select(
            F.expr(
                f"regexp_replace(regexp_replace({escaped_name_sql}, '^[.]', '%2E'), '^_', '%5F') AS file_name"
            ),
            F.encode(F.concat(line_col, F.lit("\n")), encoding).alias("content"),
        )
        .mapInArrow(_build_file_segments, _SEGMENT_SCHEMA)
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .parquet(target.path, mode="overwrite")
    )
    segments_df = spark.read.schema(_SEGMENT_SCHEMA).parquet(target.path)
    (
        segments_df.repartition(spark.sparkContext.defaultParallelism, "file_name")
        .sortWithinPartitions("file_name", "part", "batch")
        .mapInArrow(
            partial(_assemble_files, target.qualified(), header_bytes),
            "file_name string",
        )
        .write.format("noop")
        .mode("append")
        .save()
    )
    for segment_path in segments_df.inputFiles():
        (target / segment_path.rpartition("/")[2]).discard()
    target.mark_complete()


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def _build_file_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate the lines of a sorted partition into one segment per file and Arrow batch."""
    for batch_index, batch in enumerate(batches):
        file_runs, lines = pc.run_end_encode(batch["file_name"]), batch[
            "content"
        ].to_numpy(zero_copy_only=False)
        contents = [
            b"".join(lines[start:end])
            for start, end in itertools.pairwise([0, *file_runs.run_ends.to_pylist()])
        ]
        yield pa.record_batch(
            {
                "file_name": file_runs.values,
                "part": pa.array(
                    [TaskContext.get().partitionId()] * len(contents), pa.int32()
                ),
                "batch": [batch_index] * len(contents),
                "content": contents,
            }
        )


def _assemble_files(
    target: str, header_bytes: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file's segments to a hidden temporary file, then move it to its final path."""
    file_system, output_dir = _resolve_filesystem(target)
    segments = (segment for batch in batches for segment in batch.to_pylist())
    for file_name, file_segments in itertools.groupby(
        segments, key=lambda segment: segment["file_name"]
    ):
        temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as output:
            output.write(header_bytes)
            for file_segment in file_segments:
                output.write(file_segment["content"])
        file_system.move(temp_path, f"{output_dir}/{file_name}")
    yield from ()
