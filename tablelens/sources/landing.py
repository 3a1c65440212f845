"""Reconstruct text files from archived lines.

Spark's writers do not support custom file names, so executors write the files through Arrow.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    octet_length,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from tablelens.filesystem import resolve_arrow_path, exists
from tablelens.plans.staging import force_evaluation

LINES_PER_PART = 250_000

# Characters that make Spark interpret a path as a glob pattern.
GLOB_METACHARACTERS = "{}[]*?\\"

# Marks a directory where readers should strip the part prefix from file names.
_LANDED_MARKER = "_LANDED"
_PART_PREFIX = r"\Apart-[0-9]+~"
# File names are limited to 255 bytes. A longer name than this leaves no room for the prefix, so
# the file is not split.
_MAX_PREFIXED_NAME_LENGTH = 230


def land_csv_files(
    lines_df: DataFrame,
    folder: str,
    columns: list[str],
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write ``(file_name, line_no, line_text)`` rows as CSV files with ``columns`` as the header.

    Large files are split into parts, each with a header, to spread the write across tasks. Parts
    after the first, and files whose names Spark would skip or misinterpret, are named
    ``part-<n>~<name>``. Use ``original_file_name`` to recover the original name.
    """
    name = col("file_name")
    part_number = expr(f"abs(line_no div {lines_per_part})")
    escaped_name = name
    for char in f"%:{GLOB_METACHARACTERS}":
        escaped_name = replace(escaped_name, lit(char), lit(f"%{ord(char):02X}"))
    is_readable = ~name.rlike(
        rf"\A[_.]|[:{re.escape(GLOB_METACHARACTERS)}]|{_PART_PREFIX}"
    )
    omit_prefix = (part_number == 0) | (
        octet_length(escaped_name) > _MAX_PREFIXED_NAME_LENGTH
    )
    output_name = when(is_readable & omit_prefix, name).otherwise(
        concat(lit("part-"), part_number, lit("~"), escaped_name)
    )
    renamed_df = lines_df.filter("line_no <> 1").withColumn("file_name", output_name)
    fs, target_dir = resolve_arrow_path(lines_df.sparkSession, folder)
    fs.create_dir(target_dir)
    fs.open_output_stream(f"{target_dir}/{_LANDED_MARKER}").close()
    write_text_files(renamed_df, folder, header=",".join(columns) + "\n")


def is_landed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``land_csv_files`` has written to ``folder``."""
    return exists(spark, f"{folder}/{_LANDED_MARKER}")


def original_file_name(encoded_name: Column, landed: bool) -> Column:
    """Recover a file's original name from the URI-encoded ``_metadata.file_name`` of a scan."""
    name = _percent_decode(encoded_name)
    original = _percent_decode(regexp_replace(name, _PART_PREFIX, ""))
    return (
        when(encoded_name.rlike(_PART_PREFIX), original).otherwise(name)
        if landed
        else name
    )


def _percent_decode(text: Column) -> Column:
    # A plus sign is literal in a path, whereas form decoding would turn it into a space.
    decoded = url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)


def write_text_files(lines_df: DataFrame, folder: str, header: str = "") -> None:
    """Write one UTF-8 file per ``file_name``: ``header``, then its lines ordered by ``line_no``.

    Each file is streamed to a hidden temporary path and then renamed, so readers never see partial
    output. Existing files are never overwritten: one of the same size is assumed to come from an
    earlier task attempt, and a size mismatch raises an error.
    """
    fs, target_dir = resolve_arrow_path(lines_df.sparkSession, folder)
    temp_dir = f"{target_dir}/.drafts-{uuid.uuid4().hex}"

    def write_file(name: str, chunks: Iterator[pa.StringScalar]) -> None:
        if "/" in name:
            raise ValueError(f"Not a plain file name: {name}")
        temp_path = f"{temp_dir}/{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(header.encode())
            for chunk in chunks:
                stream.writelines([chunk.as_buffer(), b"\n"])
        temp_info, target_info = fs.get_file_info([temp_path, f"{target_dir}/{name}"])
        if not target_info.is_file:
            fs.move(temp_path, target_info.path)
        elif target_info.size != temp_info.size:
            raise FileExistsError(target_info.path)

    def concat_lines_by_file(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[str, pa.StringScalar]]:
        file_runs = pc.run_end_encode(batch["file_name"])
        file_lines = pa.ListArray.from_arrays(
            [0, *file_runs.run_ends.to_pylist()], batch["line_text"]
        )
        newline = pa.scalar("\n", file_lines.type.value_type)
        return zip(file_runs.values.to_pylist(), pc.binary_join(file_lines, newline))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(map(concat_lines_by_file, batches))
        for name, file_chunks in groupby(chunks, key=itemgetter(0)):
            write_file(name, map(itemgetter(1), file_chunks))
            yield pa.record_batch({"file_name": [name]})

    sorted_df = lines_df.repartition("file_name").sortWithinPartitions(
        "file_name", "line_no"
    )
    write_df = sorted_df.select("file_name", "line_text").mapInArrow(
        write_files, "file_name string"
    )
    fs.create_dir(temp_dir)
    try:
        force_evaluation(write_df)
    finally:
        fs.delete_dir(temp_dir)
