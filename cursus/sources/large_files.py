"""Compute splits aligned to record boundaries for files of any size.

A newline inside a quoted cell does not end a record, so splitting a block requires knowing whether
it starts inside quotes. Each block is scanned for both quote states, then a sequential pass over
the file's block summaries resolves the actual states. No text is shuffled, and the resulting splits
are parsed with the same expressions as small files.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cursus.functions.delimited import LATIN1, RECORD_PATTERN, UTF8
from cursus.sources.folders import Folder

# A split only reaches this size if the file has an unclosed quote or no line terminators.
MAX_PIECE_BYTES = 512 * 2**20

_RECORD = re.compile(RECORD_PATTERN.encode())
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()
_LOOK_AHEAD_BYTES = 64 * 2**10
_SUMMARY_SCHEMA = (
    "file_id bigint, file_bytes bigint, start bigint, is_utf8 boolean, "
    "readings array<struct<first_start: bigint, n_started: bigint, ends_inside: boolean>>"
)
_SPLIT_SCHEMA = (
    "file_id bigint, encoding string, n_rows bigint, is_unreadable boolean, "
    "start bigint, piece_bytes bigint, n_before bigint"
)


def compute_file_splits(
    files: DataFrame, folder: Folder, block_bytes: int, n_partitions: int
) -> DataFrame:
    """Compute the splits of each ``(file_id, stored_as, n_bytes)`` row in ``files``.

    Each split has a ``start`` offset, a length in ``piece_bytes`` and a count of preceding records
    in ``n_before`` (0 for the header's split). It also carries the file's ``encoding``, ``n_rows``
    and ``is_unreadable`` flag, which is set when any split exceeds ``MAX_PIECE_BYTES``.
    """
    summary_schema = to_arrow_schema(StructType.fromDDL(_SUMMARY_SCHEMA))

    def summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = folder.connect()
        for batch in batches:
            for block in batch.to_pylist():
                with filesystem.open_input_file(block.pop("stored_as")) as file:
                    summary = _summarise_block(
                        file, block["start"], block["start"] + block_bytes
                    )
                yield pa.RecordBatch.from_pylist([block | summary], summary_schema)

    def resolve_splits(summaries: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _build_splits(summaries.sort_by("start").to_pylist())
        )

    block_offsets = F.sequence(F.lit(0), F.col("file_bytes") - 1, F.lit(block_bytes))
    return (
        files.select("file_id", "stored_as", F.col("n_bytes").alias("file_bytes"))
        .withColumn("start", F.explode(block_offsets))
        .repartition(n_partitions, "file_id", "start")
        .mapInArrow(summarise_blocks, _SUMMARY_SCHEMA)
        .groupBy("file_id")
        .applyInArrow(resolve_splits, _SPLIT_SCHEMA)
    )


def _summarise_block(file: pa.NativeFile, start: int, stop: int) -> dict:
    """Scan the lines that begin in a block twice: starting outside quotes, then inside quotes.

    The first block cannot start inside quotes, so its second scan strips the BOM instead.
    """
    read_start = _find_next_line_start(file, start, stop)
    read_end = (
        _find_next_line_start(file, stop, stop + MAX_PIECE_BYTES)
        if read_start < stop
        else read_start
    )
    lines = file.read_at(read_end - read_start, read_start)
    if start == 0:
        without_bom = lines.removeprefix(_BYTE_ORDER_MARK)
        alternate_scan = _scan_records(without_bom, len(lines) - len(without_bom))
    else:
        alternate_scan = _scan_records(b'"' + lines, read_start - 1, n_continued=1)
    return {
        "is_utf8": _is_utf8(lines),
        "readings": [_scan_records(lines, read_start), alternate_scan],
    }


def _find_next_line_start(file: pa.NativeFile, start: int, limit: int) -> int:
    """Return the offset of the first line at or after ``start``, capped at ``limit`` or EOF."""
    if start == 0:
        return 0
    limit = min(limit, file.size())
    for offset in range(start - 1, limit, _LOOK_AHEAD_BYTES):
        newline_index = file.read_at(
            min(_LOOK_AHEAD_BYTES, limit - offset), offset
        ).find(b"\n")
        if newline_index >= 0:
            return offset + newline_index + 1
    return limit


def _scan_records(lines: bytes, offset: int, n_continued: int = 0) -> dict:
    """Return the first new record's offset, the number of new records and the final quote state.

    A record match includes the block's trailing newline only if that newline is inside quotes.
    """
    n_started, first_start, end = 0, 0, -1
    for n_started, record in enumerate(_RECORD.finditer(lines), 1 - n_continued):
        end = record.end()
        if n_started == 1:
            first_start = offset + record.start()
    return {
        "first_start": first_start,
        "n_started": n_started,
        "ends_inside": end == len(lines),
    }


def _is_utf8(content: bytes) -> bool:
    try:
        content.decode()
    except UnicodeDecodeError:
        return False
    return True


def _build_splits(summaries: list[dict]) -> list[dict]:
    is_utf8 = all(block["is_utf8"] for block in summaries)
    boundaries, n_records, scan_index = [], 0, is_utf8
    for block in summaries:
        scan = block["readings"][scan_index]
        if scan["n_started"]:
            boundaries.append((scan["first_start"], n_records))
        n_records = n_records + scan["n_started"]
        scan_index = scan["ends_inside"]

    file_bytes = summaries[0]["file_bytes"]
    starts, preceding_counts = zip(*(boundaries or [(file_bytes, 0)]), strict=True)
    sizes = [
        stop - start
        for start, stop in zip(starts, (*starts[1:], file_bytes), strict=True)
    ]
    file_metadata = {
        "file_id": summaries[0]["file_id"],
        "encoding": UTF8 if is_utf8 else LATIN1,
        "n_rows": max(n_records - 1, 0),
        "is_unreadable": max(sizes) > MAX_PIECE_BYTES,
    }
    return [
        file_metadata | {"start": start, "piece_bytes": size, "n_before": n_before}
        for start, size, n_before in zip(starts, sizes, preceding_counts, strict=True)
    ]
