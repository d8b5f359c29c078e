"""Archive a folder of text files as a table of lines, and restore it.

An archive preserves a delivery verbatim in a few compressed files that the audits can query.
"""

import posixpath
import shutil
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    floor,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
)

from brickbeta.operators.lookups import join_lookup
from brickbeta.sources.deliveries import FolderDelivery
from brickbeta.sources.file_names import ESCAPED_NAMES_MARKER, escape_name
from brickbeta.storage.paths import ManagedFolder, HadoopPath, get_task_file_system
from brickbeta.storage.scratch import checkpoint, create_scratch_folder

FIRST_CHUNK_LINES = 20_000


def archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return every line of a folder's files as ``file_name``, a 1-based ``line_no`` and ``line_text``.

    Large files are read in multiple splits. Line numbers come from per-split row counts to avoid sorting the file.
    """
    lines = checkpoint(
        FolderDelivery(spark, folder)
        .lines()
        .select("file_name", "line_no.*", "line_text")
    )
    split_key = ["file_name", "split_start"]
    split_stats = lines.groupBy(*split_key).agg(
        count("*").alias("n_lines"), F.max("row_id").alias("last_row_id")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = split_stats.select(
        *split_key, (last_line_no - col("last_row_id")).alias("shift")
    )
    line_no = col("row_id") + col("shift")
    return join_lookup(lines, offsets, split_key).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )


def unpack_archive(lines: DataFrame, first_piece_lines: int = FIRST_CHUNK_LINES) -> str:
    """Write one file per ``file_name``, in ``line_no`` order, into a new shared folder and return its path.

    Spark's writers cannot set file names, so tasks write the files directly. Large files are sorted and written in
    parallel chunks; only the final concatenation is sequential. Each attempt writes to a unique staging path and
    commits a file with a single rename, so task retries and speculative execution are safe.
    """
    spark = lines.sparkSession
    folder = HadoopPath(spark, create_scratch_folder(spark, "files"))
    staging_folder = ManagedFolder(spark, str(folder), "_drafts")
    # Later chunks are larger, so both chunk count and chunk size grow only with the square root of the file length.
    chunk_no = floor(sqrt(greatest("line_no", lit(0)) / first_piece_lines))
    chunks = (
        lines.withColumn("piece_no", chunk_no)
        .repartition("file_name", "piece_no")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "piece_no", concat("line_text", lit("\n")).alias("line"))
        .mapInArrow(
            partial(_write_chunks, staging_folder.uri()),
            "file_name string, piece_no bigint, path string",
        )
    )
    sorted_chunks = sort_array(collect_list(struct("piece_no", "path")))
    files = chunks.groupBy("file_name").agg(sorted_chunks["path"].alias("paths"))
    files.mapInArrow(
        partial(_write_file_chunks, folder.uri()), "n_files bigint"
    ).collect()
    staging_folder.remove()
    (folder / ESCAPED_NAMES_MARKER).write_text("")
    return str(folder)


def unpack_file(lines: DataFrame, file_name: str) -> str:
    """Restore one file and return its path. Creates an empty file if the archive has no lines for it."""
    folder = HadoopPath(
        lines.sparkSession, unpack_archive(lines.filter(col("file_name") == file_name))
    )
    file_path = folder / escape_name(file_name)
    if not file_path.exists():
        file_path.write_text("")
    return str(file_path)


def _iter_chunk_buffers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.Buffer]]:
    """Yield ``((file_name, piece_no), buffer)`` for each run of consecutive rows of one chunk within a batch."""
    for batch in batches:
        names, chunk_nos, lines = batch.columns
        is_boundary = pc.or_(
            pc.not_equal(names[1:], names[:-1]),
            pc.not_equal(chunk_nos[1:], chunk_nos[:-1]),
        )
        offsets = [0, *(np.flatnonzero(is_boundary) + 1).tolist()]
        texts = pc.binary_join(
            pa.ListArray.from_arrays([*offsets, len(batch)], lines),
            pa.scalar("", lines.type),
        )
        for offset, text in zip(offsets, texts):
            yield (names[offset].as_py(), chunk_nos[offset].as_py()), text.as_buffer()


def _write_chunks(
    drafts_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, staging_folder = get_task_file_system(drafts_uri)
    written_chunks = []
    for (file_name, chunk_no), buffers in groupby(
        _iter_chunk_buffers(batches), key=itemgetter(0)
    ):
        path = posixpath.join(staging_folder, uuid.uuid4().hex)
        with file_system.open_output_stream(path) as output_stream:
            for _, buffer in buffers:
                output_stream.write(buffer)
        written_chunks.append(
            {"file_name": file_name, "piece_no": chunk_no, "path": path}
        )
    if written_chunks:
        yield pa.RecordBatch.from_pylist(written_chunks)


def _write_file_chunks(
    folder_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = get_task_file_system(folder_uri)
    n_files = 0
    for batch in batches:
        for file_name, paths in zip(*(column.to_pylist() for column in batch.columns)):
            target_path = posixpath.join(folder, escape_name(file_name))
            if file_system.get_file_info(target_path).type == FileType.NotFound:
                file_system.move(
                    (
                        paths[0]
                        if len(paths) == 1
                        else _concatenate_files(file_system, paths)
                    ),
                    target_path,
                )
        n_files += len(batch)
    yield pa.record_batch({"n_files": [n_files]})


def _concatenate_files(file_system: FileSystem, paths: list[str]) -> str:
    output_path = f"{paths[0]}-{uuid.uuid4().hex}"
    with file_system.open_output_stream(output_path) as output_stream:
        for path in paths:
            with file_system.open_input_stream(path) as input_stream:
                shutil.copyfileobj(input_stream, output_stream, 8 << 20)
    return output_path
