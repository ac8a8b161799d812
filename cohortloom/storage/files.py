"""Write files with custom names from the executors."""

import itertools
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.storage.folders import Location


def _concat_contents_by_path(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, pa.BinaryScalar]]:
    """Return the path and concatenated content of each run of consecutive rows with the same path."""
    paths = pc.run_end_encode(batch["path"])
    grouped = pa.ListArray.from_arrays(
        [0, *paths.run_ends.to_pylist()], batch["content"]
    )
    return zip(
        paths.values.to_pylist(),
        pc.binary_join(grouped, pa.scalar(b"", batch["content"].type)),
    )


def write_files(chunks: DataFrame, folder: str, only_existing: bool = False) -> None:
    """Write each ``content`` to its ``path`` under ``folder``. Consecutive rows with the same path form one file.

    Each file is written to a hidden temporary path and then moved, so a task retry or rerun replaces the entire file.
    With ``only_existing``, existing files are overwritten but no new files are created.
    """
    # Tasks write through PyArrow file systems, which expect s3 instead of Hadoop's s3a and s3n schemes.
    uri = re.sub(r"\As3[an]:", "s3:", Location(chunks.sparkSession, folder).uri())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        rows = itertools.chain.from_iterable(map(_concat_contents_by_path, batches))
        for path, group in itertools.groupby(rows, key=lambda row: row[0]):
            target = posixpath.join(root, path)
            if only_existing and fs.get_file_info(target).type == FileType.NotFound:
                continue
            temp_path = posixpath.join(
                posixpath.dirname(target), f".{uuid.uuid4().hex}.draft"
            )
            fs.create_dir(posixpath.dirname(target))
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as stream:
                for _, content in group:
                    stream.write(content.as_buffer())
            fs.move(temp_path, target)
        return iter(())

    write_plan = chunks.select("path", F.col("content").cast("binary")).mapInArrow(
        write_partition, "path string"
    )
    write_plan.write.format("noop").mode("append").save()


def write_text_files(lines: DataFrame, folder: str, order: Sequence[str]) -> None:
    """Write each ``line`` to its ``path`` under ``folder`` in UTF-8, sorted by ``order`` within each file.

    Lines stream through a sort that can spill to disk, so no file has to fit in memory.
    """
    sorted_lines = lines.repartition("path").sortWithinPartitions("path", *order)
    write_files(
        sorted_lines.select("path", F.concat("line", F.lit("\n")).alias("content")),
        folder,
    )
