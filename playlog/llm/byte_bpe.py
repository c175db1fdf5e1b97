"""Byte-level BPE encoding and decoding of text columns with a given vocabulary.

A rank file gives every token its bytes and its rank; lower ranks merge first, and a token
ranks behind the parts it is merged from. Texts are cut by a split pattern and every piece is
encoded on its own. Two facts turn the merges
into a finite-state transducer:

* A sequence of tokens is the encoding of its bytes exactly when no merge crosses the
  border of any two neighbours (:meth:`Vocabulary.stay_apart`).
* So every prefix of a piece has one encoding, and it extends the encoding of a shorter
  prefix by one token.

A state holds the tokens that have begun and can still go on, each with the token before it.
Every byte leads to a next state and to the last token of the prefix that it ends. Going back
from token to token gives the encoding. Tokens are emitted once all encodings that can still
go on share them. Those part for only a few tokens, which bounds the lookahead. States are
built when a text first needs them, so the time is linear in the text, also for one endless word.

Decoding streams: token bytes go through an incremental UTF-8 decoder that carries a
character cut between two tokens.
"""

from __future__ import annotations

import base64
import codecs
import gc
import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Contractions, then words, numbers and other signs with one space before them, then white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Stands before the first token of a piece.
START = -1
# The rank of pairs that don't merge.
NEVER = float("inf")
# Two whole numbers are packed into one of 64 bits.
HALF = 32
LOWER_HALF = (1 << HALF) - 1
# What a worker remembers: states of the transducer, pairs of tokens, and the encodings of pieces up to a length.
MOST_STATES = 1 << 17
MOST_BORDERS = 1 << 17
MOST_PIECES = 3 << 15
REMEMBERED_CHARS = 32
# Short pieces that are encoded side by side.
PIECES_AT_ONCE = 1 << 14
# Bytes of a longer piece that are read before settled tokens are emitted.
STRETCH = 1 << 12
# Bytes of text, or ids, that a worker handles at once; a longer single text is still handled whole.
PORTION = 1 << 20
# Token ids handed to the decoder at once.
CHUNK = 1 << 14


class Vocabulary:
    """Tokens by bytes and by id, and the merges that their ranks imply."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = Tokens({rank: token for token, rank in ranks.items()})
        self.stay_apart = lru_cache(maxsize=MOST_BORDERS)(self._stay_apart)
        self.edge = lru_cache(maxsize=MOST_BORDERS // 8)(self._edge)

    @classmethod
    def parse(cls, rank_file: bytes) -> Vocabulary:
        """Read lines of a base64 token and its rank. All 256 single bytes must be tokens."""
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
        return cls(ranks)

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that stand at the first (0) or last (-1) place while a token's bytes merge.

        Each comes with the rank that ends its time there; the token itself stays for ever. The list is
        empty for a token that no merges lead to.
        """
        parts = [token[i:i + 1] for i in range(len(token))]
        edge = []
        while len(parts) > 1:
            pairs = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            rank = min(pairs)
            if rank == NEVER:
                return []
            at = pairs.index(rank)
            if at == (0 if side == 0 else len(pairs) - 1):
                edge.append((parts[side], rank))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [*edge, (token, NEVER)]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the two tokens are the encoding of their joined bytes: no merge crosses their border.

        Of equal ranks, the first pair of a piece merges first. Before the first token stands ``START``.
        """
        if not self.edge(self.tokens[right], 0):
            return False
        if left == START:
            return True
        before, after = iter(self.edge(self.tokens[left], -1)), iter(self.edge(self.tokens[right], 0))
        (a, a_ends), (b, b_ends) = next(before), next(after)
        while True:
            crossing = self.ranks.get(a + b, NEVER)
            if crossing < a_ends and crossing <= b_ends:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                a, a_ends = next(before)
            else:
                b, b_ends = next(after)


class Transducer:
    """Encodes pieces with one table lookup a byte.

    A thread is a node of the tree of all token bytes, for a token that has begun, and the token before it. Every
    move gives the last token of the encoding of all bytes read so far. Both are kept as one whole number each, which
    takes a fraction of the memory of pairs: the node above ``HALF`` bits and the token plus one, so that ``START`` is
    0, below them; the next state above and the last token below.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        nodes: dict[int, int] = {}
        token_at: dict[int, int] = {}
        self.depth = [0]
        for token, rank in vocabulary.ranks.items():
            node = 0
            for depth, byte in enumerate(token, 1):
                node = nodes.setdefault(node << 8 | byte, len(nodes) + 1)
                if node == len(self.depth):
                    self.depth.append(depth)
            token_at[node] = rank
        inner = {branch >> 8 for branch in nodes}
        # From a node and a byte to the next node, or none where no token goes on, and the token that ends there.
        self.branches = {branch: (node << HALF if node in inner else None, token_at.get(node)) for branch, node in nodes.items()}
        self.size = {rank: len(token) for token, rank in vocabulary.ranks.items()}
        self.sizes = np.zeros(max(self.size) + 1, np.int64)
        self.sizes[list(self.size)] = list(self.size.values())
        # The threads of every state, the number of every state, and from a state's number and a
        # byte to the next state and the last token there.
        self.threads: list[tuple[int, ...]] = []
        self.numbers: dict[tuple[int, ...], int] = {}
        self.moves: dict[int, int] = {}
        self._number((START + 1,))

    def _number(self, threads: tuple[int, ...]) -> int:
        number = self.numbers.setdefault(threads, len(self.threads))
        if number == len(self.threads):
            self.threads.append(threads)
        return number

    def _advance(self, state: int, byte: int) -> int:
        alive, last = [], None
        branches, stay_apart = self.branches, self.vocabulary.stay_apart
        for thread in self.threads[state]:
            if (branch := branches.get(thread >> HALF << 8 | byte)) is None:
                continue
            node, token = branch
            before = thread & LOWER_HALF
            if node is not None:
                alive.append(node | before)
            if token is not None and last is None and stay_apart(before - 1, token):
                last = token
        alive.append(last + 1)
        move = self.moves[state << 8 | byte] = self._number(tuple(alive)) << HALF | last
        return move

    def _make_room(self, state: int = 0) -> int:
        """Forget all states but the given one if there are too many. Returns its new number."""
        if len(self.threads) <= MOST_STATES:
            return state
        start, threads = self.threads[0], self.threads[state]
        for table in (self.threads, self.numbers, self.moves):
            table.clear()
        self._number(start)
        return self._number(threads)

    def _settled(self, state: int, last: list[int]) -> int:
        """How many of the bytes read have their final tokens: up to where the encodings that can still go on meet."""
        ends = {len(last) - self.depth[node] for node in (thread >> HALF for thread in self.threads[state])}
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - self.size[last[end - 1]])
        return ends.pop()

    def encode_piece(self, piece: bytes) -> bytes:
        """The ids of a piece as packed 32-bit integers."""
        if (token := self.vocabulary.ranks.get(piece)) is not None:  # also one that no merges lead to
            return packed((token,))
        emitted, last = [], []
        state, moves, size = 0, self.moves, self.size
        for begin in range(0, len(piece), STRETCH):
            state = self._make_room(state)
            for byte in piece[begin:begin + STRETCH]:
                move = moves.get(state << 8 | byte) or self._advance(state, byte)
                state = move >> HALF
                last.append(move & LOWER_HALF)
            settled = end = len(last) if begin + STRETCH >= len(piece) else self._settled(state, last)
            tokens = []
            while end:
                tokens.append(last[end - 1])
                end -= size[last[end - 1]]
            emitted.append(packed(tokens[::-1]))
            del last[:settled]
        return b"".join(emitted)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Encode many short pieces side by side: each round reads one byte of all, and makes every different move once."""
        self._make_room()
        length = np.array([len(piece) for piece in pieces])
        width = max(1, length.max())
        data = np.array(pieces, f"S{width}").view(np.uint8).reshape(-1, width)
        state, last = np.zeros(len(pieces), np.int64), np.zeros(data.shape, np.int32)
        for at in range(width):
            rows = np.flatnonzero(length > at)
            keys, of_key = np.unique(state[rows] << 8 | data[rows, at], return_inverse=True)
            moves = np.array([self.moves.get(key) or self._advance(key >> 8, key & 255) for key in keys.tolist()], np.int64)[of_key]
            state[rows], last[rows, at] = moves >> HALF, moves & LOWER_HALF
        # Back from the end of every piece, token by token.
        ids, count, end = np.zeros_like(last), np.zeros_like(length), length.copy()
        while len(rows := np.flatnonzero(end)):
            count[rows] += 1
            token = last[rows, end[rows] - 1]
            ids[rows, width - count[rows]] = token
            end[rows] -= self.sizes[token]
        flat, ends = ids[np.arange(width) >= width - count[:, None]].tobytes(), (4 * np.cumsum(count)).tolist()
        whole = map(self.vocabulary.ranks.get, pieces)
        return [flat[a:b] if token is None else packed((token,)) for a, b, token in zip([0, *ends], ends, whole)]


class Encodings(dict):
    """The packed ids of every piece; short pieces are remembered in two generations."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.machine = Transducer(vocabulary)
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        return self.machine.encode_piece(piece.encode())

    def encode(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Encode texts that are cut into pieces."""
        if len(self) >= MOST_PIECES:
            self.older = dict(self)
            self.clear()
        new = []
        for piece in set().union(*texts).difference(self):
            if piece in self.older:
                self[piece] = self.older[piece]
            elif len(piece) <= REMEMBERED_CHARS:
                new.append(piece)
        # In sorted order, pieces with a common beginning share the states that were just built.
        new.sort()
        for begin in range(0, len(new), PIECES_AT_ONCE):
            some = new[begin:begin + PIECES_AT_ONCE]
            self.update(zip(some, self.machine.encode_pieces([piece.encode() for piece in some])))
        return [np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32) for pieces in texts]


def packed(ids: Sequence[int]) -> bytes:
    return struct.pack(f"={len(ids)}i", *ids)


class Tokens(dict):
    """The bytes of every id; none for ids that the vocabulary lacks."""

    def __missing__(self, token: int) -> bytes:
        return b""


def decode_stream(chunks: Iterable[Iterable[int]], tokens: Tokens) -> Iterator[str]:
    """Turn chunks of ids into text as they come. Bytes that are no UTF-8 become U+FFFD."""
    utf8 = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for chunk in chunks:
        yield utf8.decode(b"".join(map(tokens.__getitem__, chunk)))
    yield utf8.decode(b"", final=True)


# Kept by every worker process from task to task.
_vocabulary = lru_cache(maxsize=2)(Vocabulary.parse)


@lru_cache(maxsize=2)
def _encodings(rank_file: bytes) -> Encodings:
    return Encodings(_vocabulary(rank_file))


def encode_texts(docs: DataFrame, rank_file: bytes, *, text_col: str = "text", ids_col: str = "token_ids",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the token ids of a text column as ``ids_col``, an array of int.

    A null or empty text has no tokens. All columns and rows stay, repeated ones too; a column
    that is already called ``ids_col`` is replaced. Special tokens are ordinary text.
    """
    docs = docs.drop(*[c for c in [ids_col] if c != text_col])
    shape = _with_column(docs, ids_col, "array<int>")
    return docs.mapInArrow(partial(_encode, rank_file=rank_file, text_at=docs.columns.index(text_col), ids_col=ids_col,
                                   pattern=pattern), shape)


def decode_ids(docs: DataFrame, rank_file: bytes, *, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of a column of token ids as ``text_col``.

    Null ids give an empty text, ids that the vocabulary lacks are skipped, and bytes that form no
    character become U+FFFD. A column that is already called ``text_col`` is replaced.
    """
    docs = docs.drop(*[c for c in [text_col] if c != ids_col])
    shape = _with_column(docs, text_col, "string")
    return docs.mapInArrow(partial(_decode, rank_file=rank_file, ids_at=docs.columns.index(ids_col), text_col=text_col), shape)


def _with_column(docs: DataFrame, name: str, kind: str):
    return docs.limit(0).select("*", F.lit(None).cast(kind).alias(name)).schema


def portions(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """Cut a batch wherever the sizes of its rows reach another multiple of ``PORTION``."""
    part = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64) // PORTION
    borders = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for begin, end in zip(borders, borders[1:]):
        yield batch.slice(begin, end - begin)


def _encode(batches: Iterator[pa.RecordBatch], rank_file: bytes, text_at: int, ids_col: str,
            pattern: str) -> Iterator[pa.RecordBatch]:
    split = regex.compile(pattern).findall
    encodings = _encodings(rank_file)
    for part in (part for batch in batches for part in portions(batch, pc.binary_length(batch.column(text_at)))):
        gc.disable()  # the large tables hold no cycles, and looking for some takes a quarter of the time
        try:
            ids = encodings.encode([split(text or "") for text in part.column(text_at).to_pylist()])
        finally:
            gc.enable()
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids or [np.zeros(0, np.int32)])))
        yield part.append_column(ids_col, column)


def _decode(batches: Iterator[pa.RecordBatch], rank_file: bytes, ids_at: int, text_col: str) -> Iterator[pa.RecordBatch]:
    tokens = _vocabulary(rank_file).tokens
    for part in (part for batch in batches for part in portions(batch, pc.list_value_length(batch.column(ids_at)))):
        texts = []
        for row in part.column(ids_at):
            ids = row.values.to_numpy(zero_copy_only=False) if row.is_valid else ()
            chunks = (ids[i:i + CHUNK].tolist() for i in range(0, len(ids), CHUNK))
            texts.append("".join(decode_stream(chunks, tokens)))
        yield part.append_column(text_col, pa.array(texts, pa.string()))
