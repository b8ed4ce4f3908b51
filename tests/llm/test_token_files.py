import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem
from tokenizers import Tokenizer

from roadbeat.llm import token_files
from roadbeat.llm.queries import packed_token_files
from roadbeat.llm.token_files import (
    BLOCK_IDS,
    TokenShard,
    pack_ids,
    read_token_files,
    unpack_ids,
    write_token_files,
)
from roadbeat.llm.vocabulary import BYTE_BPE, tokenizer_file
from roadbeat.session import session_setting
from tests.frames import make_df
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs,
    generate_text,
)


def reference_token_ids(name, texts, end_id=2):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_packs_ids_at_exact_bit_width(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 150, dtype=np.uint32)
    packed = pack_ids(ids, bits)
    assert len(packed) == 192 * bits // 8
    assert int.from_bytes(packed, "little") == sum(
        value << bits * pos for pos, value in enumerate(ids.tolist())
    )
    assert unpack_ids(packed, bits)[:150].tolist() == ids.tolist()


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_round_trip_preserves_document_order_across_shards(spark, tmp_path, name):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (40, "tied a"),
        (40, "tied b"),
        (41, "twice"),
        (41, "twice"),
    ]
    docs = make_df(spark, DOCS_SCHEMA, rows[::-1]).selectExpr(
        "*", "'mine' AS start", "'mine' AS shard"
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        write_token_files(docs, str(tmp_path), tokenizer_file(name), 2)
    assert len(list(tmp_path.glob("*.tokens"))) > 2
    # Simulate a partial shard left behind by a lost executor.
    (tmp_path / "shard-000001-999999.tokens").write_bytes(b"half a shard")

    actual = collect_sorted_by_id(read_token_files(spark, str(tmp_path)), "start")
    expected = reference_token_ids(name, [t for _, t in rows])
    assert [(row.doc_id, row.token_ids) for row in actual] == [
        (row[0], ids) for row, ids in zip(rows, expected)
    ]
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        list(map(len, expected))
    ).tolist()


def test_shard_supports_arbitrary_range_reads(spark, tmp_path):
    texts = [generate_text(seed, 900) for seed in range(6)]
    output_dir = tmp_path / "with blank"
    write_token_files(
        make_docs(spark, texts), str(output_dir), tokenizer_file(BYTE_BPE), 70_000
    )
    ids = sum(reference_token_ids(BYTE_BPE, texts, 70_000), [])
    total = len(ids)
    (path,) = output_dir.glob("*.tokens")
    with TokenShard(str(path)) as shard:
        assert shard.bits == 17 and path.stat().st_size < total * 17 / 8 + 400
        for start, stop in [
            (0, 0),
            (5, 9),
            (BLOCK_IDS - 1, 2 * BLOCK_IDS + 1),
            (total - 3, total),
            (0, total),
        ]:
            assert shard.read(start, stop).tolist() == ids[start:stop]
        with pytest.raises(IndexError):
            shard.read(0, total + 1)
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(ValueError, match="not a complete"):
        TokenShard(str(path))


def test_shard_opens_from_relative_path_and_hadoop_uri(spark, tmp_path, monkeypatch):
    write_token_files(
        make_docs(spark, ["one text"]), str(tmp_path), tokenizer_file(BYTE_BPE), 2
    )
    (path,), (ids,) = tmp_path.glob("*.tokens"), reference_token_ids(
        BYTE_BPE, ["one text"]
    )
    monkeypatch.chdir(tmp_path)
    with TokenShard(path.name) as shard:
        assert shard.read(0, len(ids)).tolist() == ids

    # Mock an S3 bucket backed by the local file.
    locations_by_uri = {"s3://bucket/shard": (LocalFileSystem(), str(path))}
    monkeypatch.setattr(
        token_files, "FileSystem", SimpleNamespace(from_uri=locations_by_uri.get)
    )
    with TokenShard("s3a://bucket/shard") as shard:
        assert shard.read(0, len(ids)).tolist() == ids


def test_empty_table_round_trips(spark, tmp_path):
    write_token_files(
        make_df(spark, DOCS_SCHEMA, []), str(tmp_path), tokenizer_file(BYTE_BPE), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_checksums_match_reference_tokenizer(spark, data_root):
    texts = (
        pq.read_table(data_root / "sf0.001/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    checksums = [
        row.ids_crc32
        for row in collect_sorted_by_id(
            packed_token_files(spark, str(data_root / "sf0.001"))
        )
    ]
    assert checksums == [
        zlib.crc32(np.array(ids, "<u4").tobytes())
        for ids in reference_token_ids(BYTE_BPE, texts)
    ]
