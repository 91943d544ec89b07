"""Landing zstd dump files: large declared windows, several frames, byte-exact
lines, only files directly under the two dump folders."""

from __future__ import annotations

import fcntl
import io
import os
from threading import Thread

import pytest
import zstandard

from mentiongraph.sources.zstd_dumps import _read_lines, land_zstd_dumps


def _frame(data: bytes, window_log: int | None = None) -> bytes:
    out = bytearray(zstandard.ZstdCompressor(write_content_size=False).compress(data))
    if window_log is not None:
        # Declare a larger window in the frame header than the data needs.
        out[5] = (window_log - 10) << 3
    return bytes(out)


def test_land_zstd_dumps(spark, scratch_dir):
    root = f"{scratch_dir}/dumps"
    # Made-up dump lines for the test; one holds a carriage return and one
    # non-ASCII text, both kept byte-exact.
    files = {
        "comments/RC_2025-01.zst": (["{\"a\": 1}", "", "x\ry", "ünï ‿"], 28),
        "comments/RC_2025-02.zst": (["line %d" % i for i in range(1000)], 31),
        "submissions/RS_2025-01.zst": (["s1", "s2", "s3"], None),
        "submissions/nested/RS_2025-01.zst": (["skip"], None),
        "other/RS_2025-01.zst": (["skip"], None),
    }
    for path, (values, window) in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        data = "".join(v + "\n" for v in values).encode()
        if path.endswith("RC_2025-02.zst"):
            half = len(data) // 2
            blob = _frame(data[:half], window) + _frame(data[half:])
        else:
            blob = _frame(data, window)
        with open(f"{root}/{path}", "wb") as f:
            f.write(blob)

    got = {tuple(r) for r in land_zstd_dumps(spark, root, f"{scratch_dir}/landed").collect()}
    want = {
        (path, i + 1, path.startswith("submissions/"), v)
        for path, (values, _) in files.items()
        if path.count("/") == 1 and path.split("/")[0] in ("comments", "submissions")
        for i, v in enumerate(values)
    }
    assert got == want


def test_a_missing_dump_folder_is_an_error(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/dumps/comments")
    with pytest.raises(FileNotFoundError):
        land_zstd_dumps(spark, f"{scratch_dir}/dumps", f"{scratch_dir}/landed")


def test_damage_costs_only_the_lines_it_hits(spark, scratch_dir):
    root, out = f"{scratch_dir}/dumps", f"{scratch_dir}/landed"
    # Deliberately corrupted files, made up for the test.
    files = {
        "comments/bytes.zst": _frame(b"one\n\xfftwo\nthree\n"),
        "comments/open_end.zst": _frame(b"a\nb"),
        "comments/empty.zst": b"",
        "comments/long.zst": _frame(b"x" * 3_000_000 + b"\ny\n"),
        "submissions/cut.zst": _frame(b"s1\ns") + _frame(b"2\n") + _frame(b"s3 is lost\n")[:-8],
        "submissions/noise.zst": _frame(b"n1\n") + b"not compressed",
    }
    for path, data in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "wb") as f:
            f.write(data)
    got = {(r.path.split("/")[1], r.line_no): r.value for r in land_zstd_dumps(spark, root, out).collect()}
    assert got == {
        ("bytes.zst", 1): "one", ("bytes.zst", 2): None, ("bytes.zst", 3): "three",
        ("open_end.zst", 1): "a", ("open_end.zst", 2): "b",
        ("long.zst", 1): "x" * 3_000_000, ("long.zst", 2): "y",
        ("cut.zst", 1): "s1", ("cut.zst", 2): "s2", ("noise.zst", 1): "n1",
    }
    assert [tuple(r) for r in spark.read.parquet(f"{out}/broken_lines").collect()] == [("comments/bytes.zst", 2, b"\xfftwo")]
    assert {r.path for r in spark.read.parquet(f"{out}/damaged_files").collect()} == {"submissions/cut.zst", "submissions/noise.zst"}


def test_one_large_window_at_a_time():
    small, large = _frame(b"a\nb\n"), _frame(b"c\n", 31)
    got = []
    # Only the second frame of the file has a large window.
    task = Thread(target=lambda: got.extend(line for line, _ in _read_lines(io.BytesIO(small + large))), daemon=True)
    folder = os.open(".", os.O_RDONLY)
    try:
        fcntl.flock(folder, fcntl.LOCK_EX)  # as another task of the executor does
        assert [line for line, _ in _read_lines(io.BytesIO(small))] == [b"a", b"b"]
        task.start()
        task.join(1)
        assert task.is_alive() and got == [b"a", b"b"]
    finally:
        os.close(folder)
    task.join(60)
    assert got == [b"a", b"b", b"c"]
