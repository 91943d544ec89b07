"""Landing zstd-compressed dump files as a splittable Parquet line table.

The dumps are newline-delimited JSON compressed with zstd, some with
windows of up to 2^31 bytes (beyond the 2^27 default limit of decoders) and
some made of several concatenated frames. A zstd file cannot be split, so
each file is decoded by one task; the landed Parquet table can then be read
by any number of tasks.

The file list is a DataFrame, range-partitioned so files spread over tasks.
``mapInPandas`` streams each file through a decoder in fixed-size chunks and
emits batches of at most ``batch_lines`` lines and about ``batch_bytes``
bytes, so memory per task is bounded by the decoder window, one batch and
one line, never by the file size. Of the files with large windows, each
executor decodes one at a time, so that it never holds several of them. Files
are opened through ``pyarrow.fs``, which reads local, HDFS and object-store
paths alike.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from mentiongraph.sources.dumps import COMMENTS, SUBMISSIONS
from mentiongraph.sources.tables import read_table, write_table

# Largest window a dump may use: 2^31 bytes.
MAX_WINDOW = 1 << 31
# Larger windows than decoders accept by default; an executor holds one of them at a time.
LARGE_WINDOW = 1 << 27
# The header of a frame takes no more bytes than this.
HEADER_BYTES = 18
# Compressed bytes decoded at a time. Repetitive text may grow a thousandfold.
READ_BYTES = 1 << 14
# One row for each line, and one without a number for each damaged file.
DECODED_SCHEMA = "path string, line_no bigint, is_submission boolean, value string, bytes binary, damage string"


def list_dump_files(spark: SparkSession, root: str) -> DataFrame:
    """Files directly under ``comments/`` and ``submissions/`` of ``root``.

    ``path`` is relative to ``root``; ``uri`` is the full location. Listing
    is metadata only, done through the Hadoop file system of the session. A
    missing folder is an error, as it would otherwise look like empty dumps.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    rows = []
    for folder in (COMMENTS, SUBMISSIONS):
        hpath = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{folder}")
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            raise FileNotFoundError(f"no dump folder {hpath.toString()}")
        for status in fs.listStatus(hpath):
            if status.isFile():
                rows.append((folder + status.getPath().getName(), status.getPath().toString()))
    return spark.createDataFrame(rows, "path string, uri string")


def _open(uri: str):
    from pyarrow import fs as pafs

    filesystem, where = pafs.FileSystem.from_uri(uri)
    # Raw bytes: no decompression by file extension.
    return filesystem.open_input_stream(where, compression=None)


@contextmanager
def _large_window() -> Iterator[None]:
    """Wait until no other task of this executor decodes a file with a large window.

    An executor's tasks share its working folder, so they lock that. The lock
    also ends with the process that holds it.
    """
    import fcntl

    folder = os.open(".", os.O_RDONLY)
    try:
        fcntl.flock(folder, fcntl.LOCK_EX)
        yield
    finally:
        os.close(folder)


def _window(frame: bytes) -> int:
    """Bytes of text that a decoder of this frame must keep; 0 if its header is damaged."""
    import zstandard

    try:
        return zstandard.get_frame_parameters(frame).window_size
    except zstandard.ZstdError:
        return 0


def _read_lines(raw) -> Iterator[tuple[bytes | None, str | None]]:
    """``(line, None)`` for each line of a compressed stream, then ``(None, damage)`` if it has any.

    A last line without a newline counts only when the stream ends soundly.
    """
    import zstandard

    with ExitStack() as held:
        decompressor = zstandard.ZstdDecompressor(max_window_size=MAX_WINDOW)
        frame, open_line, alone = None, [], False
        while data := raw.read(READ_BYTES):
            while data:
                if not frame:
                    if len(data) < HEADER_BYTES:
                        data += raw.read(READ_BYTES)
                    if not alone and _window(data) > LARGE_WINDOW:
                        held.enter_context(_large_window())
                        alone = True
                    frame = decompressor.decompressobj()
                try:
                    text = frame.decompress(data)
                except zstandard.ZstdError as error:
                    yield None, str(error)
                    return
                data = frame.unused_data if frame.eof else b""
                frame = None if frame.eof else frame
                # Lines end at "\n" only; "\r" and other separators stay in the value.
                *ended, rest = text.split(b"\n")
                if ended:
                    yield b"".join([*open_line, ended[0]]), None
                    yield from ((line, None) for line in ended[1:])
                    open_line = []
                if rest:
                    open_line.append(rest)
        if frame:
            yield None, "cut off"
        elif open_line:
            yield b"".join(open_line), None


def decode_dump_files(
    files: Iterator[pd.DataFrame], batch_lines: int = 65536, batch_bytes: int = 4 << 20
) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: (path, uri) rows to rows of ``DECODED_SCHEMA``."""
    for chunk in files:
        for path, uri in zip(chunk["path"], chunk["uri"]):
            with _open(uri) as raw:
                lines: list[bytes] = []
                first, size = 1, 0
                for line, damage in _read_lines(raw):
                    if damage:
                        yield _batch(path, [None], [None], [None], damage)
                        continue
                    lines.append(line)
                    size += len(line)
                    if len(lines) == batch_lines or size >= batch_bytes:
                        yield _line_batch(path, first, lines)
                        first += len(lines)
                        lines, size = [], 0
                if lines:
                    yield _line_batch(path, first, lines)


def _text(line: bytes) -> str | None:
    try:
        return line.decode("utf-8")
    except UnicodeDecodeError:
        return None


def _line_batch(path: str, first: int, lines: list[bytes]) -> pd.DataFrame:
    values = [_text(line) for line in lines]
    broken = [line if value is None else None for line, value in zip(lines, values)]
    return _batch(path, range(first, first + len(lines)), values, broken, None)


def _batch(path: str, numbers: Sequence[int | None], values: list, broken: list, damage: str | None) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "path": path,
            "line_no": pd.array(numbers, dtype="Int64"),
            "is_submission": path.startswith(SUBMISSIONS),
            "value": pd.Series(values, dtype=object),
            "bytes": pd.Series(broken, dtype=object),
            "damage": pd.Series([damage] * len(values), dtype=object),
        }
    )


def land_zstd_dumps(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Decode every dump file under ``root`` into tables below ``out``; returns the lines.

    No damage ends the run. ``lines`` holds each line that can still be read,
    with a null ``value`` where its bytes aren't UTF-8; nothing is repaired.
    ``broken_lines`` (``path, line_no, bytes``) keeps those bytes, and
    ``damaged_files`` (``path, damage``) tells which files end too soon.

    The listing is dealt to as many partitions as there are files, so that
    every file gets its own task.
    """
    files = list_dump_files(spark, root)
    decoded = files.repartitionByRange(max(1, files.count()), "path").mapInPandas(decode_dump_files, DECODED_SCHEMA)
    # Files are decoded once; both reports are small and come from the stored rows.
    decoded = read_table(spark, write_table(decoded, out, "lines"))
    write_table(decoded.where("bytes IS NOT NULL").select("path", "line_no", "bytes"), out, "broken_lines")
    write_table(decoded.where("damage IS NOT NULL").select("path", "damage"), out, "damaged_files")
    return decoded.where("line_no IS NOT NULL").select("path", "line_no", "is_submission", "value")
