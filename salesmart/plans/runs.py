"""Track completed job steps and their inputs, so that a restart reruns only unfinished or stale steps."""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Callable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.fingerprints import checksum
from salesmart.session import map_concurrently
from salesmart.sinks.folders import HadoopFolder

log = logging.getLogger(__name__)


class JobRun:
    """One run of a job, used as a context manager.

    Resumes the last run under ``<folder>/_runs`` if it is incomplete, unless ``resume`` is false.
    A failed step blocks only its downstream steps. Failures are raised as an ``ExceptionGroup``
    on exit, and the run is left incomplete so that the next attempt can resume it.
    """

    def __init__(self, spark: SparkSession, folder: str, resume: bool = True):
        runs = HadoopFolder(spark, folder) / "_runs"
        last_run = runs.version(max(runs.version_numbers(), default=1))
        self._markers = (
            last_run if resume and not last_run.is_complete() else runs.next_version()
        )
        self._attempts: dict[str, int] = {}
        self._failures: list[Exception] = []

    def __enter__(self) -> JobRun:
        self._markers.create()
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is not None:
            return
        if self._failures:
            raise ExceptionGroup(
                "steps failed; run the job again to finish it", self._failures
            )
        self._markers.mark_complete()

    def finished(self, *steps: str) -> bool:
        """Return whether ``do`` has completed all these steps or found them already complete."""
        return all(step in self._attempts for step in steps)

    def results_of(self, *steps: str) -> list[int]:
        """Return the attempt numbers of finished steps, as input for a downstream step so that reruns invalidate it."""
        return [self._attempts[step] for step in steps]

    def do(
        self,
        steps: Mapping[str, Callable[[], object]],
        input_of: Callable[[str], object],
        recall: Callable[[str], object] | None = None,
    ) -> None:
        """Run the named steps concurrently, skipping those whose last attempt succeeded on the same input.

        ``input_of`` returns plain values that fingerprint a step's arguments and data. ``recall`` is called
        with the name of each skipped step, to register its existing output in this session.
        """

        def run_if_stale(step: str) -> int:
            attempts = self._markers / step
            last_attempt = max(attempts.version_numbers(), default=0)
            digest = hashlib.sha256(repr(input_of(step)).encode()).hexdigest()
            if (attempts.version(last_attempt) / digest).is_complete():
                if recall:
                    recall(step)
                return last_attempt
            attempts.version(last_attempt + 1).create()
            steps[step]()
            (attempts.version(last_attempt + 1) / digest).mark_complete()
            log.info("finished %s", step)
            return last_attempt + 1

        def try_step(step: str) -> None:
            try:
                self._attempts[step] = run_if_stale(step)
            except Exception as error:
                error.add_note(f"in step {step}")
                self._failures.append(error)

        map_concurrently(self._markers.spark, try_step, steps)


def compute_file_listing_checksum(spark: SparkSession, *paths: str) -> str:
    """Checksum the paths, sizes and modification times of the files at ``paths``, without reading their contents."""
    files = spark.read.format("binaryFile").load(list(paths))
    return files.agg(checksum(["path", "length", "modificationTime"])).first()[0]


def compute_source_checksum(df: DataFrame) -> str:
    """Checksum a DataFrame's input file listing, or its rows if it has no input files."""
    if files := df.inputFiles():
        return compute_file_listing_checksum(
            df.sparkSession, *map(_escape_glob_path, files)
        )
    return df.agg(checksum(df.columns)).first()[0]


def _escape_glob_path(uri: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
