import os
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ladderflow.llm import perfect_hash, plans, tokens
from ladderflow.llm.token_store import TokenStore, write_token_store
from tests.comparing import collect_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    deduplicate_texts_by_id,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　.,!?:;<|>'saZ19éñqlrev漢😀",
    "'ll",
    "  ",
    "\n\n",
    "<|endoftext|>",
    " the",
]


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        min_size=1,
        max_size=20,
    )
)
def test_fragment_encoding_matches_full_text_encoding(encode, texts):
    assert encode_texts(
        tokens.encoder_for(tokens.default_tokenizer_file()), texts
    ) == list(map(encode, texts))


def test_fragment_cache_size_is_bounded(encode, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_FRAGMENTS", 50)
    encoder = tokens.Encoder(Tokenizer.from_file(tokens.default_tokenizer_file()))
    for seed in range(5):
        assert encode_texts(encoder, [generate_text(seed, 100)]) == [
            encode(generate_text(seed, 100))
        ]
        assert len(encoder._known) <= 150


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Mixed  CASE, spaces.\n", ""]
    expected = [
        [
            *Tokenizer.from_file(tokenizer_path)
            .encode(text, add_special_tokens=False)
            .ids,
            0,
        ]
        for text in texts
    ]
    assert encode_texts(tokens.encoder_for(tokenizer_path), texts) == expected


@pytest.mark.parametrize("count", [1, 2, 3, 17, 50_000])
def test_hash_function_is_minimal_and_perfect(count):
    keys = np.arange(count, dtype=np.uint64) * 977
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, count)], count
    )
    assert sorted(slots) == list(range(count))


def test_shards_store_raw_tokens_in_doc_id_order_and_support_lookup(
    spark, encode, tmp_path
):
    texts = {
        seed * 7919 % 10_007 - 5000: generate_text(seed, seed % 9)
        for seed in range(700)
    }
    write_token_store(
        documents(spark, texts.items()), str(tmp_path / "written"), shard_bytes=5000
    )
    store_dir = shutil.copytree(tmp_path / "written", tmp_path / "a copy")
    (store_dir / "shard-00000-of-a-lost-task.ids").write_bytes(b"\xff" * 64)
    store = TokenStore.open(str(store_dir))

    stored_tokens = np.concatenate(
        [np.fromfile(store_dir / name, "<u2") for name in store.shard_files]
    )
    assert len(store.shard_files) > 4
    assert stored_tokens.tolist() == [
        token for doc_id in sorted(texts) for token in encode(texts[doc_id])
    ]
    assert all(
        store.get(doc_id).tolist() == encode(text) for doc_id, text in texts.items()
    )
    assert all(
        store.get(doc_id) is None for doc_id in range(-300, 300) if doc_id not in texts
    )

    requested_ids = [*range(-2000, 2000), *texts, None][::2]
    fetched_rows = store.fetch(
        spark.createDataFrame([(doc_id,) for doc_id in requested_ids], "doc_id long")
    ).collect()
    assert sorted(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in fetched_rows
    ) == [
        (doc_id, encode(texts[doc_id]))
        for doc_id in sorted(texts.keys() & set(requested_ids))
    ]
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), str(store_dir))


def test_edge_case_rows_round_trip(spark, encode, odd_corpus):
    expected, offset = [], 0
    for doc_id, text in deduplicate_texts_by_id(EDGE_CASE_ROWS).items():
        token_ids = encode(text)
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    assert sorted(collect_rows(plans.stored_token_ids(spark, odd_corpus))) == expected
