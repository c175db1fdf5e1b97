"""Byte-level BPE against a plain merge loop and tiktoken, and the way back to text."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from playlog.llm import byte_bpe
from playlog.llm.byte_bpe import Tokens, Transducer, Vocabulary, decode_ids, decode_stream, encode_texts, packed

# A made-up vocabulary: all bytes, then a few merges. None leads to "here" and "there".
MERGED = [b"th", b"he", b"the", b"in", b"ing", b"aa", b"aaaa", "é".encode(), b" t", b" the", b"er", b"here", b"there"]
RANKS = {bytes([i]): i for i in range(256)} | {token: 256 + i for i, token in enumerate(MERGED)}


def rank_file(ranks: dict[bytes, int]) -> bytes:
    import base64
    return b"\n".join(base64.b64encode(token) + b" " + str(rank).encode() for token, rank in ranks.items())


def merge_plainly(piece: bytes) -> tuple[int, ...]:
    parts = [piece] if piece in RANKS else [bytes([byte]) for byte in piece]
    while pairs := [(RANKS[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in RANKS]:
        _, i = min(pairs)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return tuple(RANKS[part] for part in parts)


def test_pieces_match_the_merge_loop_also_when_states_are_forgotten(monkeypatch):
    random.seed(3)
    pieces = [bytes(random.choices(b"theinga r", k=random.randint(1, 30))) for _ in range(3000)] + [b"a" * n for n in range(1, 40)]
    expected = [packed(merge_plainly(piece)) for piece in pieces]
    for most, stretch in ((byte_bpe.MOST_STATES, byte_bpe.STRETCH), (20, 1), (20, 3)):
        monkeypatch.setattr(byte_bpe, "MOST_STATES", most)
        monkeypatch.setattr(byte_bpe, "STRETCH", stretch)
        machine = Transducer(Vocabulary(RANKS))
        assert [machine.encode_piece(piece) for piece in pieces] == expected
        assert len(machine.threads) <= most + 1 + stretch
        assert machine.encode_pieces([b"", *pieces, b"\0", b"a\0"]) == [b"", *expected, packed([0]), packed([97, 0])]


def test_states_hold_whole_numbers_only():
    """Pairs take several times the memory, so that fewer states can be remembered and more are built again."""
    machine = Transducer(Vocabulary(RANKS))
    machine.encode_pieces([b"there", b"thing", b" the"])
    assert len(machine.threads) > 5 and {type(thread) for threads in machine.threads for thread in threads} == {int}
    assert {type(move) for move in machine.moves.values()} == {int}


def test_an_endless_word_takes_linear_time():
    assert len(Transducer(Vocabulary(RANKS)).encode_piece(b"a" * 1_000_000)) == 4 * 250_000


def test_documents_match_tiktoken(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    import tiktoken
    with open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks=Vocabulary.parse(ranks).ranks)
    texts = [None, "", " ", "It's 12 o'clock,\n\n  isn't it?\t", "Ünïcode 漢字かな 😀👩‍👩‍👧 <|endoftext|>", "x" * 5000 + "  　 ", "\x00\r\n\x1c"]
    docs = spark.createDataFrame([(i, text, 5) for i, text in enumerate(texts * 2)], "doc_id long, text string, token_ids int")
    rows = decode_ids(encode_texts(docs, ranks), ranks).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row.token_ids == known.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "")


def test_decoding_carries_characters_across_chunks_and_marks_broken_ones():
    tokens = Tokens({i: bytes([i]) for i in range(256)})
    text = "aé漢😀"
    assert "".join(decode_stream(([byte] for byte in text.encode()), tokens)) == text
    assert "".join(decode_stream([[0xF0, 0x9F], [], [65, 999]], tokens)) == "�A"
    assert "".join(decode_stream([[0xE6]], tokens)) == "�"


def test_batches_are_cut_by_size(monkeypatch):
    monkeypatch.setattr(byte_bpe, "PORTION", 10)
    texts = ["a" * 4, None, "b" * 7, "c" * 50, "", "d", "e" * 9]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    parts = [part.column(0).to_pylist() for part in byte_bpe.portions(batch, pc.binary_length(batch.column(0)))]
    assert parts == [texts[:2], texts[2:3], texts[3:6], texts[6:]]
    assert [part.num_rows for part in byte_bpe.portions(batch[:0], pc.binary_length(batch[:0].column(0)))] == [0]


def test_empty_tables_and_vocabularies_without_all_bytes(spark):
    docs = spark.createDataFrame([], "text string")
    ranks = rank_file(RANKS)
    assert decode_ids(encode_texts(docs, ranks), ranks).columns == ["text", "token_ids", "decoded"]
    assert encode_texts(docs, ranks).count() == 0
    with pytest.raises(ValueError):
        Vocabulary.parse(rank_file({b"a": 0}))
