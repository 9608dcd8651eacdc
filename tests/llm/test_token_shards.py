"""Round-trip tests for Simple-8b encoding and token shard files."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import documents, random_text, with_edge_case_rows
from tideledger.llm import simple8b
from tideledger.llm.token_shards import Shard, read_shards, write_shards
from tideledger.llm.tokenization import encode_with_tokenizers, read_tokenizer


@settings(deadline=None, database=None, derandomize=True, max_examples=60)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 1_500)), max_size=5),
    st.data(),
)
def test_pack_unpack_round_trips_any_slice(chunk_specs, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[], *[rng.integers(2**bits, size=size) for bits, size in chunk_specs]]
    ).astype(np.uint32)
    packed = simple8b.pack(ids)
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert simple8b.unpack(packed, 0, len(ids)).tolist() == ids.tolist()
    assert simple8b.unpack(packed, start, end).tolist() == ids[start:end].tolist()


def test_pack_fills_words_greedily_and_escapes_rare_large_ids():
    packed = simple8b.pack(
        np.array([0] * 360 + [1] * 60 + [2**32 - 1, 255, 254, 1, 2, 3, 4], np.uint32)
    )
    assert (packed.words >> np.uint64(60)).tolist() == [0, 1, 2, 9]
    assert (packed.escape, packed.exceptions.tolist()) == (255, [2**32 - 1, 255])


def test_shards_store_all_rows_in_doc_id_order(spark, tmp_path):
    rows = with_edge_case_rows(
        (3 * i - 50, random_text(i, i) + " Déjà, <|endoftext|>") for i in range(90)
    )
    shard_dir = tmp_path / "with space 100%"
    tokenizer = Tokenizer.from_str(read_tokenizer())
    write_shards(
        documents(spark, rows),
        encode_with_tokenizers(),
        str(shard_dir),
        end_id=2,
        shard_ids=1_500,
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]

    stored = read_shards(spark, str(shard_dir)).orderBy("start").collect()
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored] == expected
    assert [row.start + row.n_tokens for row in stored] == np.cumsum(
        list(map(len, expected))
    ).tolist()
    shards = [
        Shard.from_bytes(np.memmap(path, mode="r"))
        for path in sorted(shard_dir.glob("*.s8b"))
    ]
    assert len(shards) > 5
    assert [
        shard.ids(index).tolist()
        for shard in shards
        for index in range(len(shard.doc_ids))
    ] == expected


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_output_without_tokens_is_readable_and_cannot_be_overwritten(
    spark, tmp_path, rows
):
    args = (
        documents(spark, rows),
        lit(None).cast("array<int>"),
        str(tmp_path / "shards"),
    )
    write_shards(*args)
    assert read_shards(spark, args[2]).collect() == [(1, 0, 0, b"")] * len(rows)
    with pytest.raises(FileExistsError):
        write_shards(*args)
