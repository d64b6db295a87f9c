"""Test that reassembled packed chunks match the tokenizer's token IDs."""

import os
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm.packing import pack_documents
from tallymill.llm.reports import tokenizer_file
from tallymill.llm.tokens import build_encoder, pack_ids
from tests.llm.corpus import create_documents_df, generate_text

FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0.,'!7İΣß́中",
    "The",
    "the",
    "JAM",
    "'s",
    "'LL",
    "é",
    "<|endoftext|>",
]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_lookup_encoding_matches_full_text_tokenization(vocabulary):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], vocabulary).read_text(
        encoding="utf-8"
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = build_encoder(tokenizer_json)

    @settings(max_examples=1000, deadline=None, database=None)
    @given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
    def assert_matches_tokenizer(text):
        expected_ids = pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        assert encode(pa.array(["other", text, "", text])[1:]).to_pylist() == [
            expected_ids,
            b"",
            expected_ids,
        ]

    assert_matches_tokenizer()


def test_chunks_follow_binary_decomposition_of_length_and_reconstruct_document(spark):
    texts = {
        1: generate_text(Random(1), 30_000),
        2: "Two words.",
        3: "",
        4: None,
        None: "No id, ÉTÉ 2024",
    }
    chunks = pack_documents(
        create_documents_df(spark, [*texts.items(), (2, texts[2])]),
        tokenizer_file(),
        end_id=1,
    ).collect()
    assert len({chunk.sequence_id for chunk in chunks}) == len(chunks)
    lengths = [
        chunk.length for chunk in sorted(chunks, key=lambda chunk: chunk.sequence_id)
    ]
    assert lengths == sorted(lengths)

    chunks_by_doc = defaultdict(dict)
    for chunk in chunks:
        assert (chunk.offset, chunk.ids_crc32) == (0, zlib.crc32(chunk.ids))
        chunks_by_doc[chunk.doc_id][chunk.start] = struct.unpack(
            f"<{chunk.length}I", chunk.ids
        )
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc_id, text in texts.items():
        expected_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        doc_chunks = [
            token_ids for _, token_ids in sorted(chunks_by_doc[doc_id].items())
        ]
        remainder_lengths = [
            1 << bit for bit in reversed(range(11)) if len(expected_ids) >> bit & 1
        ]
        assert [
            token_id for token_ids in doc_chunks for token_id in token_ids
        ] == expected_ids
        assert (
            list(map(len, doc_chunks))
            == [2048] * (len(expected_ids) // 2048) + remainder_lengths
        )
    assert Counter(chunk.doc_id for chunk in chunks)[2] == 2 * len(chunks_by_doc[2])


def test_max_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            create_documents_df(spark, []), tokenizer_file(), 1, max_length=1000
        )
