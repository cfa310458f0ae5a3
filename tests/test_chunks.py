"""Chunks cut by content against checksums taken byte by byte."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from tests.replay import Replay
from treeline.plans.chunks import chunk_dedup_savings, cut


def plain_cut(content: bytes) -> list[bytes]:
    ends = [i for i in range(32, len(content)) if zlib.crc32(content[i - 32 : i]) % 128 == 0]
    return [content[a:b] for a, b in zip([0, *ends], [*ends, len(content)]) if a < b]


def test_chunks_end_where_the_checksum_says():
    rng = random.Random(1)
    for n in (0, 1, 31, 32, 33, 20_000):
        content = rng.randbytes(n)
        assert cut(content) == plain_cut(content) and b"".join(cut(content)) == content
    assert len(cut(bytes(range(256)) * 40)) > 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chunk_dedup_savings(spark, folder, tmp_path):
    r = Replay(folder)
    held, size, known = {}, {}, {}
    for row in r.rows("blobs"):
        body = (row["content"] or "").encode()
        if not row["is_binary"] and row["content"] is not None and hashlib.sha1(b"blob %d\0" % len(body) + body).hexdigest() == row["blob_id"]:
            if row["blob_id"] not in known:
                known[row["blob_id"]] = plain_cut(body)
            held.setdefault(row["repo_id"], {})[row["blob_id"]] = len(body)
    chunks = {repo: {c for blob in blobs for c in known[blob]} for repo, blobs in held.items()}
    for found in chunks.values():
        for c in found:
            size[c] = size.get(c, 0) + 1
    total = lambda x: sum(map(len, x))
    want = {
        (repo, len(blobs), sum(blobs.values()), len(chunks[repo]), total(chunks[repo]), total(c for c in chunks[repo] if size[c] == 1))
        for repo, blobs in held.items()
    }
    got = chunk_dedup_savings(spark, r.root, out=str(tmp_path)).collect()
    assert want and len(got) == len(want) and set(map(tuple, got)) == want
