"""Tests for atomic raw file writes and for sharding a flat directory."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyarrow import fs

from riskgauge.cli import main
from riskgauge.sources.bar_files import BarFolder, copy_into_shards, file_name
from riskgauge.sources.files import write_file_atomically
from tests.support import collect_sorted_tuples


def test_interrupted_write_keeps_previous_file_and_hides_temp_files(spark, tmp_path):
    def interrupt_move(temp_path, path):
        raise InterruptedError

    local_fs = fs.LocalFileSystem()
    failing_fs = SimpleNamespace(
        open_output_stream=local_fs.open_output_stream, move=interrupt_move
    )
    write_file_atomically(local_fs, f"{tmp_path}/A.csv", b"earlier")
    for name, content in (("A.csv", b"later"), ("B.csv", b"")):
        with pytest.raises(InterruptedError):
            write_file_atomically(failing_fs, f"{tmp_path}/{name}", content)
    assert collect_sorted_tuples(BarFolder(spark, str(tmp_path)).all_texts()) == [
        ("A", "earlier")
    ]


def test_concurrent_writes_never_expose_partial_file(tmp_path):
    path = tmp_path / "A.csv"
    contents = [bytes([n]) * (2**18 + n) for n in range(4)]

    def write_and_verify(content):
        write_file_atomically(fs.LocalFileSystem(), str(path), content)
        return path.read_bytes() in contents

    with ThreadPoolExecutor(4) as pool:
        assert all(pool.map(write_and_verify, contents * 25))
    assert list(tmp_path.iterdir()) == [path]


def test_flat_directory_is_copied_into_shards_byte_for_byte(spark, tmp_path):
    # Synthetic contents, including one with a byte order mark and one with invalid UTF-8.
    edge_cases = {
        "^IDX": b"\xef\xbb\xbfDate\r\n",
        "A&B": b"caf\xe9\n",
        "_X": b"x",
        "NONE": b"",
    }
    contents = {
        file_name(s): c
        for s, c in (edge_cases | {f"S{n}": b"%d" % n for n in range(30)}).items()
    }
    flat_dir = tmp_path / "flat"
    sharded_dir = tmp_path / "sharded"
    flat_dir.mkdir()
    for name, content in contents.items():
        (flat_dir / name).write_bytes(content)

    main(["shard-raw", f"--raw={flat_dir}", f"--output={sharded_dir}", "--shards=3"])
    assert copy_into_shards(spark, str(flat_dir), str(sharded_dir), 3) == len(contents)
    for paths in (sharded_dir.glob("shard-[012]/*"), flat_dir.iterdir()):
        assert sorted((path.name, path.read_bytes()) for path in paths) == sorted(
            contents.items()
        )
    for target_dir, num_shards in ((sharded_dir, 4), (flat_dir, 3)):
        with pytest.raises(ValueError, match="neither empty"):
            copy_into_shards(spark, str(flat_dir), str(target_dir), num_shards)
