"""Helpers to lay stored tables out as a sequence of files for stream replay."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq


def split_table(src: str, sort_keys: list[tuple[str, str]], pieces: int, dest: str | None = None) -> tuple[str, list[str]]:
    """Write ``src`` sorted by ``sort_keys`` as ``pieces`` files with increasing modification times."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=sort_keys))
    dest = dest or tempfile.mkdtemp(prefix="rivulet-split-")
    step = -(-table.num_rows // pieces)
    paths = []
    now = time.time() - 10_000
    for i in range(pieces):
        path = os.path.join(dest, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (now + i, now + i))
        paths.append(path)
    return dest, paths
