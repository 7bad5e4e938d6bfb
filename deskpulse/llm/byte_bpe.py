"""Byte-level BPE: encode texts to token ids by a table of merge ranks, and decode them.

A text is cut by a split pattern and each piece is encoded on its own.  Within
a piece, a segment tree over its byte positions holds, for every range, the
lowest rank of a mergeable pair and the leftmost place where it starts; the root
is the next merge.  A merge touches only the pair itself and its two live
neighbours, so a piece of n bytes takes O(n log n) steps however long it is.

Short pieces, which are nearly all, are encoded together: their trees are the rows of
one array, and each step does the next merge of every piece that has one.

Results equal those of the ``tiktoken`` library without special tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from deskpulse.functions.memory import releasing

#: Pieces that the common byte-level vocabularies encode separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Memory, in bytes, for the ids of words that a task has met.
REMEMBERED_BYTES = 64 << 20
#: About what a remembered word takes beside its characters and ids.
_ENTRY_BYTES = 200
#: Texts are encoded in groups of about this many characters.
GROUP_CHARACTERS = 1 << 19
#: Rows in each batch of decoded texts.
BATCH_ROWS = 500
#: Bytes of the longest pieces that are encoded together, two less than the width of their trees.
TOGETHER = (14, 30, 62)
#: Pieces whose trees are held at once.
ROWS_TOGETHER = 1 << 13

_NO_PAIR = 1 << 62
#: White space next to a space: there a split between words depends on both sides.
_WIDE_GAP = re.compile(r" \s|[^\S ] | $")
_SINGLE_SPACE = regex.compile(r"(?<=\S) (?=\S)")


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    n, rank_of = len(piece), ranks.get
    size = 1 << (n - 1).bit_length()
    tree = [_NO_PAIR] * (2 * size)
    for i in range(n - 1):
        rank = rank_of(piece[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    ends, before = list(range(1, n + 1)), list(range(-1, n))
    while tree[1] != _NO_PAIR:
        start = tree[1] & (size - 1)
        middle = ends[start]
        end = ends[start] = ends[middle]
        before[end] = start
        # The merged pair's second half starts no pair now; the merged token and the one before it start new ones.
        for i, until in ((middle, 0), (start, ends[end] if end < n else 0), (before[start], end)):
            if i < 0:
                continue
            rank = rank_of(piece[i:until]) if until else None
            value = _NO_PAIR if rank is None else rank * size + i
            node = size + i
            while node and tree[node] != value:
                tree[node] = value
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:ends[start]]])
        start = ends[start]
    return ids


class Vocabulary:
    """Tokens by rank, and the rank of the token that any two adjacent ones merge to."""

    def __init__(self, table: bytes) -> None:
        self.ranks = parse_ranks(table)
        self.whole = {token: np.int32(rank).tobytes() for token, rank in self.ranks.items()}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.factor = max(self.ranks.values()) + 2
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.factor + right + 1] = rank
        self.pairs = np.array(sorted(pairs))
        self.merged = np.array([*(pairs[key] for key in self.pairs.tolist()), _NO_PAIR])

    def merged_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair; ``_NO_PAIR`` where the two don't merge or one is -1."""
        keys = left * self.factor + right + 1
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], _NO_PAIR)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as the bytes of 32-bit numbers."""
        ids = list(map(self.whole.get, pieces))
        waiting = np.array([i for i, found in enumerate(ids) if found is None], np.int64)
        lengths = np.fromiter((len(pieces[i]) for i in waiting), np.int64, len(waiting))
        for i in waiting[lengths > TOGETHER[-1]]:
            ids[i] = np.array(merge_bytes(pieces[i], self.ranks), np.int32).tobytes()
        for shortest, longest in zip((0, *TOGETHER), TOGETHER):
            group = waiting[(lengths > shortest) & (lengths <= longest)].tolist()
            for at in range(0, len(group), ROWS_TOGETHER):
                part = group[at:at + ROWS_TOGETHER]
                for i, found in zip(part, self._merge_together([pieces[i] for i in part], longest + 2)):
                    ids[i] = found
        return ids

    def _merge_together(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Ids of pieces of fewer than ``size - 1`` bytes, one row for each.

        A piece's bytes stand at the places from 1; places without a token hold -1.
        """
        m, bits = len(pieces), size.bit_length() - 1
        filled = np.array(pieces, f"S{size - 1}").view(np.uint8).reshape(m, size - 1)
        used = np.arange(size - 1) < np.fromiter(map(len, pieces), np.int64, m)[:, None]
        tokens = np.full((m, size), -1)
        tokens[:, 1:] = np.where(used, self.single.take(filled), -1)
        places = np.arange(size)
        tree = np.full((m, 2 * size), _NO_PAIR)
        ranks = self.merged_rank(tokens[:, :-1], tokens[:, 1:])
        tree[:, size:-1] = np.where(ranks == _NO_PAIR, _NO_PAIR, (ranks << bits) + places[:-1])
        for level in range(bits - 1, -1, -1):
            nodes = tree[:, 2 << level:4 << level]
            np.minimum(nodes[:, ::2], nodes[:, 1::2], out=tree[:, 1 << level:2 << level])
        after, before = np.tile(places + 1, m), np.tile(places - 1, m)

        # All arrays are read and written flat: row r of the tree begins at 2 * size * r, and of the others at size * r.
        tokens, tree, row = tokens.reshape(-1), tree.reshape(-1), size * np.arange(m)
        while True:
            best = tree.take(2 * row + 1)
            live = np.flatnonzero(best != _NO_PAIR)
            if not len(live):
                break
            row, best = row.take(live), best.take(live)
            start, merged = best & (size - 1), best >> bits
            middle = after.take(row + start)
            end, previous = after.take(row + middle), before.take(row + start)
            tokens[row + start], tokens[row + middle] = merged, -1
            after[row + start], before[row + end] = end, start
            # The merged pair's second half starts no pair now; the merged token and the one before it start new ones.
            begins = np.concatenate((start, previous))
            ranks = self.merged_rank(np.concatenate((merged, tokens.take(row + previous))), np.concatenate((tokens.take(row + end), merged)))
            trees, node = np.tile(2 * row, 3), np.concatenate((begins, middle)) + size
            tree[trees + node] = _NO_PAIR
            tree[(trees + node)[:len(begins)]] = np.where(ranks == _NO_PAIR, _NO_PAIR, (ranks << bits) + begins)
            for _ in range(bits):
                left = trees + (node & -2)
                node >>= 1
                tree[trees + node] = np.minimum(tree.take(left), tree.take(left + 1))
        found = tokens >= 0
        ids = tokens[found].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(found.reshape(m, size).sum(axis=1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]


class Encoder:
    """Encodes texts and remembers the ids of words, each with the space before it and its punctuation."""

    def __init__(self, vocabulary: Vocabulary, pattern: str) -> None:
        self.vocabulary = vocabulary
        self.split = regex.compile(pattern).findall
        self.words: dict[str, bytes] = {}
        self.size = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as the bytes of 32-bit numbers."""
        # No piece reaches over a single space between words.
        cut = [_SINGLE_SPACE.split(text) if _WIDE_GAP.search(text) else text.split(" ") for text in texts]
        if self.size > REMEMBERED_BYTES:
            self.words, self.size = {}, 0
        new = set(chain.from_iterable(words[1:] for words in cut)).difference(self.words)
        plain = [word for word in new if " " not in word]
        wide = [word for word in new if " " in word]
        pieces = self.split(" " + " ".join(plain)) if plain else []
        starts = [i for i, piece in enumerate(pieces) if piece[0] == " "]
        for part in chain((" " + word for word in wide), (words[0] for words in cut)):
            starts.append(len(pieces))
            pieces += self.split(part)
        ids = self.vocabulary.encode_pieces([piece.encode() for piece in pieces])
        grouped = [b"".join(ids[a:b]) for a, b in pairwise([*starts, len(ids)])]
        self.words.update(zip(chain(plain, wide), grouped))
        self.size += _ENTRY_BYTES * len(new) + sum(map(len, new)) + sum(map(len, grouped[:len(new)]))
        return [b"".join([first, *map(self.words.__getitem__, words[1:])]) for first, words in zip(grouped[len(new):], cut)]


def parse_ranks(table: bytes) -> dict[bytes, int]:
    """Ranks by token from the lines ``<base64 token> <rank>`` of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines())}


@lru_cache(maxsize=1)
def _vocabulary(table: bytes) -> Vocabulary:
    return Vocabulary(table)


@lru_cache(maxsize=1)
def _tokens(table: bytes) -> pa.Array:
    """The tokens' bytes at their ranks; NULL at ranks without a token."""
    ranks = parse_ranks(table)
    tokens = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def read_ranks(path: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file's content; its folder defaults to the environment variable ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _schema_with(df: DataFrame, new: list[tuple[str, str]]) -> str:
    columns = [(f.name, f.dataType.simpleString()) for f in df.schema] + new
    return ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in columns)


def _groups(batch: pa.RecordBatch, place: int) -> Iterator[pa.RecordBatch]:
    """Slices of consecutive rows with about ``GROUP_CHARACTERS`` characters of text each."""
    sizes = _ends(pc.fill_null(pc.utf8_length(batch.column(place)), 0))[1:]
    starts = np.flatnonzero(np.diff(sizes // GROUP_CHARACTERS, prepend=-1))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def _ends(counts: pa.Array) -> np.ndarray:
    """0 and the running totals."""
    return np.concatenate(([0], np.cumsum(counts.to_numpy(zero_copy_only=False), dtype=np.int64)))


def _decode(lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes of each list's tokens, which lie one after the other once all are taken."""
    ids = lists.flatten()
    ends = _ends(pc.fill_null(pc.list_value_length(lists), 0))
    known = pc.fill_null(pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), False)
    taken = tokens.take(pc.if_else(known, ids, None))
    unknown = _ends(taken.is_null())[ends]
    missing = pc.or_(lists.is_null(), pa.array(unknown[1:] > unknown[:-1]))
    if not len(taken):
        return pc.if_else(missing, None, pa.array([b""] * len(lists), pa.binary()))
    _, offsets, data = taken.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(taken) + 1)[ends]
    joined = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(offsets), data])
    return pc.if_else(missing, None, joined).cast(pa.binary())


def encode_texts(docs: DataFrame, table: bytes, text_column: str = "text", ids_column: str = "token_ids",
                 pattern: str = SPLIT_PATTERN, decoded_column: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids_column`` (replaced if it exists).

    NULL and empty texts have no ids.  All rows and other columns stay as they
    are; an empty table gives an empty result.  ``decoded_column`` names a column for
    the bytes that the ids stand for, to check them against the text in the same pass.
    """
    new = [(ids_column, "array<int>")] + ([(decoded_column, "binary")] if decoded_column else [])
    docs = docs.drop(*[name for name, _ in new])
    place = docs.columns.index(text_column)

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(_vocabulary(table), pattern)
        for whole in batches:
            for batch in _groups(whole, place):
                ids = encoder.encode([text or "" for text in batch.column(place).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                added = [lists, _decode(lists, _tokens(table))] if decoded_column else [lists]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *[name for name, _ in new]])

    return docs.mapInArrow(run, _schema_with(docs, new))


def decode_ids(docs: DataFrame, table: bytes, ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids stand for in ``bytes_column`` (replaced if it exists).

    NULL ids decode to NULL, and so does a list with an id that the table lacks.
    """
    docs = docs.drop(bytes_column)
    place = docs.columns.index(ids_column)

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(table)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                decoded = _decode(batch.column(place), tokens)
                yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, bytes_column])

    return docs.mapInArrow(run, _schema_with(docs, [(bytes_column, "binary")]))
