"""Shards: near equal sizes, gapless slots, whole groups of equal texts, hot texts subdivided."""

import zlib
from collections import defaultdict

from tidewater.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, text string, shard string, size int"


def test_sizes_slots_and_groups(spark):
    rows = [(i, f"text {i % 700} " * (1 + i * 7 % 50), "x", 1) for i in range(2000)]
    rows += [(2000 + i, "one very common text " * 9, "x", 1) for i in range(1500)]
    rows += [(None, None, "x", 1), (5, "", "x", 1), (5, "", "x", 1), (9000, "long " * 3000, "x", 1)]
    found = assign_shards(spark.createDataFrame(rows, SCHEMA), 8).collect()
    assert len(found) == len(rows) and {r["law"] for r in found} == {"bytes"}
    want = sorted((str(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert sorted((str(r["doc_id"]), r["size"], r["text_crc32"]) for r in found) == want
    shards, groups = defaultdict(list), defaultdict(set)
    for r in found:
        shards[r["shard"]].append(r)
        groups[r["text_crc32"]].add(r["shard"])
    assert sorted(shards) == list(range(8))
    for part in shards.values():
        assert sorted(r["slot"] for r in part) == list(range(len(part)))
    held = [sum(r["size"] for r in part) for part in shards.values()]
    assert max(held) - min(held) < 0.1 * sum(held) / 8
    common = zlib.crc32(("one very common text " * 9).encode())
    assert len(groups[common]) > 1
    assert all(len(s) == 1 for crc, s in groups.items() if crc != common)


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA), 16).collect() == []


def test_written_shards_hold_whole_records(spark, tmp_path):
    rows = [(i, f"record {i}", None) for i in range(300)]
    write_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 4, str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(map(tuple, back.select("doc_id", "text", "lang").collect())) == rows
    assert {r[0] for r in back.select("shard").distinct().collect()} == {0, 1, 2, 3}
