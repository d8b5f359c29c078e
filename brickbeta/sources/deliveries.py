"""A delivery is a set of named text files. It can be read from a folder or from a table of archived lines."""

from __future__ import annotations

import io
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from typing import Protocol
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    min_by,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from brickbeta.functions.text import is_blank
from brickbeta.operators.lookups import broadcast_if_small, join_lookup
from brickbeta.sources.file_names import has_escaped_names, source_file_name
from brickbeta.storage.paths import get_task_file_system

MAX_WHOLE_FILE_BYTES = 16 << 20


class Delivery(Protocol):
    def select_files(self, condition: Column) -> Delivery:
        """Filter the delivery to the files that match a condition on ``file_name``."""

    def lines(self) -> DataFrame:
        """Return every line as ``file_name``, ``line_text`` and a ``line_no`` that sorts in file order."""

    def data_lines(self, **file_exprs: Column) -> DataFrame:
        """Return the ``line_text`` of every non-blank line, excluding each file's header.

        ``file_exprs`` adds columns computed once per file from ``file_name`` and ``header`` (the first line).
        """


@dataclass(frozen=True)
class ArchivedDelivery:
    """A delivery backed by a table of ``file_name``, ``line_no`` and ``line_text``."""

    archive: DataFrame

    def select_files(self, condition: Column) -> ArchivedDelivery:
        return ArchivedDelivery(self.archive.filter(condition))

    def lines(self) -> DataFrame:
        return self.archive

    def headers(self) -> DataFrame:
        """Return each file's ``header`` and ``header_line_no``."""
        return self._with_header(
            self.archive.groupBy("file_name").agg(
                F.min("line_no").alias("header_line_no")
            )
        )

    def files(self) -> DataFrame:
        """Return one row per file with its ``header``, header line number, line count and data line count."""
        is_non_blank = ~is_blank(col("line_text"))
        counts = self.archive.groupBy("file_name").agg(
            F.min("line_no").alias("header_line_no"),
            count("*").alias("n_lines"),
            (
                count_if(is_non_blank) - min_by(is_non_blank.cast("bigint"), "line_no")
            ).alias("n_data_lines"),
        )
        return self._with_header(counts)

    def data_lines(self, **file_exprs: Column) -> DataFrame:
        files = (
            self.headers()
            .withColumns(file_exprs)
            .select("file_name", "header_line_no", *file_exprs)
        )
        return self.data_lines_of(files).select(*file_exprs, "line_text")

    def data_lines_of(self, files: DataFrame) -> DataFrame:
        """Return the data lines of ``files`` joined with its columns, which must include ``header_line_no``."""
        lines = join_lookup(
            self.archive.filter(~is_blank(col("line_text"))), files, ["file_name"]
        )
        return lines.filter(col("line_no") > col("header_line_no"))

    def _with_header(self, files: DataFrame) -> DataFrame:
        """Join each file's header by line number. Aggregating the text instead would sort the text of every line."""
        lines = self.archive.selectExpr(
            "file_name", "line_no AS header_line_no", "line_text AS header"
        )
        return lines.join(
            broadcast_if_small(files), ["file_name", "header_line_no"]
        ).distinct()


@dataclass(frozen=True)
class FolderDelivery:
    """A delivery backed by a folder, a glob or a single file. The file listing is cached on first use."""

    spark: SparkSession
    path: str
    condition: Column | None = None
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
    _sources: dict[tuple, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def select_files(self, condition: Column) -> FolderDelivery:
        return replace(
            self,
            condition=(
                condition if self.condition is None else self.condition & condition
            ),
        )

    def lines(self) -> DataFrame:
        line_no = struct("split_start", monotonically_increasing_id().alias("row_id"))
        return self._scan().select("file_name", line_no.alias("line_no"), "line_text")

    def data_lines(self, **file_exprs: Column) -> DataFrame:
        """Return data lines, reading small files whole (one scan, no join) and splitting large ones across tasks."""
        lines = self._small_file_lines(file_exprs)
        large_files = self._read("binaryFile").filter(
            col("_metadata.file_size") > self.whole_file_bytes
        )
        if not large_files.isEmpty():
            lines = lines.unionByName(self._large_file_lines(large_files, file_exprs))
        return lines.filter(~is_blank(col("line_text")))

    def listing(self) -> DataFrame:
        """List the name, size and modification time of each non-empty file without opening it."""
        return self._read("binaryFile").select(
            "file_name", "length", "modificationTime"
        )

    def _read(self, fmt: str, **options: object) -> DataFrame:
        """Load the selected files in the given format. Each reader is cached so that it lists the folder only once."""
        if (key := (fmt, *options.items())) not in self._sources:
            file_name = source_file_name(has_escaped_names(self.spark, self.path))
            self._sources[key] = self.spark.read.load(
                self.path, fmt, **options
            ).withColumn("file_name", file_name)
        return (
            self._sources[key]
            if self.condition is None
            else self._sources[key].filter(self.condition)
        )

    def _scan(self, whole_files: bool = False) -> DataFrame:
        return self._read("text", wholetext=whole_files, lineSep="\n").select(
            "file_name",
            "_metadata.file_path",
            "_metadata.file_size",
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line_text"),
        )

    def _small_file_lines(self, file_exprs: dict[str, Column]) -> DataFrame:
        files = self._scan(whole_files=True).filter(
            col("file_size") <= self.whole_file_bytes
        )
        files = files.withColumn(
            "header", substring_index("line_text", "\n", 1)
        ).withColumns(file_exprs)
        lines = files.select(
            *file_exprs,
            posexplode(split("line_text", "\n")).alias("position", "line_text"),
        )
        return lines.filter(col("position") > 0).drop("position")

    def _large_file_lines(
        self, files: DataFrame, file_exprs: dict[str, Column]
    ) -> DataFrame:
        scan = self._scan().filter(col("file_size") > self.whole_file_bytes)
        if not file_exprs:
            return (
                _with_first_line_flag(scan, "line_text")
                .filter(~col("is_first"))
                .select("line_text")
            )
        lines = _with_first_line_flag(scan, "file_path", "line_text").filter(
            ~col("is_first")
        )
        paths = files.select("_metadata.file_path", "file_name")
        headers = paths.mapInArrow(
            _read_headers, "file_path string, file_name string, header binary"
        )
        file_metadata = headers.withColumn(
            "header", col("header").cast("string")
        ).withColumns(file_exprs)
        lookup = file_metadata.select("file_path", *file_exprs)
        return join_lookup(lines, lookup, ["file_path"]).select(
            *file_exprs, "line_text"
        )


def _read_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append each file's first line as raw bytes. Spark's line reader would strip a byte-order mark."""

    def read_first_line(uri: str) -> bytes:
        file_system, path = get_task_file_system(quote(uri, safe=string.punctuation))
        with file_system.open_input_stream(path) as stream:
            return io.BufferedReader(stream).readline().removesuffix(b"\n")

    for batch in batches:
        yield batch.append_column(
            "header",
            pa.array(map(read_first_line, batch["file_path"].to_pylist()), pa.binary()),
        )


def _with_first_line_flag(scan: DataFrame, *columns: str) -> DataFrame:
    """Flag the first row of each file's first split as ``is_first``. Doing this in SQL would require a shuffle."""

    def flag_first_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_hash = 0
        for batch in batches:
            file_hashes = batch["opened_file"].to_numpy()
            is_first = (file_hashes != 0) & (
                file_hashes != np.append(previous_hash, file_hashes[:-1])
            )
            previous_hash = file_hashes[-1]
            yield batch.select(columns).append_column("is_first", pa.array(is_first))

    first_split_hash = (
        when(col("split_start") == 0, xxhash64("file_path"))
        .otherwise(0)
        .alias("opened_file")
    )
    schema = ", ".join(
        [*(f"{column} string" for column in columns), "is_first boolean"]
    )
    return scan.select(*columns, first_split_hash).mapInArrow(flag_first_lines, schema)
