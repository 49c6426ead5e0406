"""Byte-level BPE: encode texts by a table of ranks, and decode the ids again.

Texts are cut before merging, at the same places as by this pattern, but without a regex engine:
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
Every character has a class, which with a look at its successors makes it a symbol, and every symbol is
a function from the state before it to the state after it.  Composing functions is associative, so a scan
finds the state before each character of millions at once; state and symbol say whether a piece begins.
Pieces are merged once each and kept in a bounded cache.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from crumbwise.llm.words import texts

LETTER, NUMBER, OTHER, SPACE = range(4)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CACHED_PIECES = 200_000

# States: inside letters, numbers, others or white space; after a space that joins what follows; one or two
# letters of a contraction to come; after a finished piece.
IN_L, IN_N, IN_O, IN_W, JOINS, ONE, TWO, DONE = range(8)
# Symbols: letter, number, other; white space before more of it or the end; last white space before a
# piece, if a plain space (joins it) or not; apostrophe before s, t, m, d or before re, ve, ll.
L, N, O, W, LAST_SPACE, LAST_WHITE, SHORT, LONG = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a symbol, and whether a piece begins with it."""
    if symbol == L and state in (ONE, TWO):
        return (DONE if state == ONE else ONE), False
    for sort, inside in ((L, IN_L), (N, IN_N), (O, IN_O)):
        if symbol == sort:
            return inside, state not in (inside, JOINS)
    if symbol == W:
        return IN_W, state != IN_W
    if symbol in (LAST_SPACE, LAST_WHITE):
        return (JOINS if symbol == LAST_SPACE else DONE), True
    if state in (IN_O, JOINS):
        return IN_O, False
    return (ONE if symbol == SHORT else TWO), True


class Splitter:
    """Finds where pieces begin, by a scan over transition functions."""

    def __init__(self):
        self.classes = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
        self.classes[WHITE_SPACE] = SPACE
        self.begins = np.array([[_step(s, x)[1] for x in range(8)] for s in range(8)])
        plain = [tuple(_step(s, x)[0] for s in range(8)) for x in range(8)]
        first = [(_step(DONE, x)[0],) * 8 for x in range(8)]  # the first character of a text forgets the state before
        number = {f: i for i, f in enumerate(dict.fromkeys([*plain, *first, tuple(range(8))]))}
        queue = list(number)
        for f in queue:
            for g in plain:
                made = tuple(g[s] for s in f)
                if made not in number:
                    number[made] = len(number)
                    queue.append(made)
        self.functions = np.array(list(number), np.uint8)
        self.generators = np.array([number[f] for f in plain + first], np.uint16)
        self.then = np.array([[number[tuple(g[s] for s in f)] for g in number] for f in number], np.uint16)
        self.same = number[tuple(range(8))]

    def _scan(self, f: np.ndarray) -> np.ndarray:
        """Composition of each function with all before it."""
        if len(f) < 64:
            for i in range(1, len(f)):
                f[i] = self.then[f[i - 1], f[i]]
            return f
        rows = -(-len(f) // 64)
        grid = np.full(rows * 64, self.same, np.uint16)
        grid[:len(f)] = f
        grid = grid.reshape(rows, 64).T.copy()
        for j in range(1, 64):
            grid[j] = self.then[grid[j - 1], grid[j]]
        before = self._scan(grid[-1].copy())[:-1]
        grid[:, 1:] = self.then[before, grid[:, 1:]]
        return grid.T.reshape(-1)[:len(f)]

    def starts(self, codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """True where a piece begins; ``firsts`` are the positions at which texts begin."""
        n = len(codes)
        kind = np.append(self.classes[codes], [SPACE, SPACE])
        nxt = kind[1:n + 1].copy()
        ends = np.append(firsts[1:], n) - 1
        nxt[ends] = SPACE  # the end of a text counts as white space
        symbol = kind[:n].copy()
        white = np.flatnonzero(symbol == SPACE)
        symbol[white] = np.where(nxt[white] == SPACE, W, np.where(codes[white] == 32, LAST_SPACE, LAST_WHITE))
        last = np.zeros(n + 2, bool)
        last[ends] = True
        quotes = np.flatnonzero(codes == 39)
        quotes = quotes[~last[quotes]]
        after = codes[quotes + 1]
        symbol[quotes[np.isin(after, [ord(c) for c in "stmd"])]] = SHORT
        room = ~last[quotes + 1]
        quotes, after = quotes[room], after[room]
        pair = after.astype(np.int64) << 32 | codes[quotes + 2]
        symbol[quotes[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
        place = symbol.astype(np.intp)
        place[firsts] += 8
        state = self.functions[self._scan(self.generators[place]), 0]
        before = np.empty(n, np.uint8)
        before[1:] = state[:-1]
        before[firsts] = DONE
        return self.begins[before, symbol]


class _Pieces(dict):
    """Piece to the bytes of its 32-bit ids; merged when first asked for."""

    def __init__(self, ranks: dict):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = [self.ranks[piece]] if piece in self.ranks else merge(piece, self.ranks)
        self[piece] = out = np.array(ids, np.int32).tobytes()
        return out


def merge(piece: bytes, ranks: dict) -> list[int]:
    """Join the neighbours of least rank, the leftmost first, until no pair has one; n log n in the length."""
    n = len(piece)
    end, left = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if middle in (0, n) or end[middle] != stop:  # one of the two has been merged since
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            left[stop] = i
            if (r := ranks.get(piece[i:end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if (h := left[i]) >= 0 and (r := ranks.get(piece[h:stop])) is not None:
            heapq.heappush(heap, (r, h, stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


class Tokenizer:
    """Encodes and decodes columns of texts with the ranks of a ``.tiktoken`` file."""

    def __init__(self, lines: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
        self.pieces, self.splitter = _Pieces(ranks), Splitter()
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.sizes = np.array([len(t) for t in tokens])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.tokens = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, column: pa.Array):
        """For each text its ids and the byte offset at which each token ends."""
        for t in texts(column):
            raw = t.data.tobytes()
            codes = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
            at = np.flatnonzero((t.data & 0xC0) != 0x80)
            texts_at = np.searchsorted(at, t.offsets)
            firsts = np.unique(texts_at[:-1][np.diff(texts_at) > 0])
            cuts = at[self.splitter.starts(codes, firsts)] if len(codes) else at
            rows = np.searchsorted(cuts, t.offsets)
            cuts = np.append(cuts, len(raw)).tolist()
            for a, b in zip(rows[:-1], rows[1:], strict=True):
                found = b"".join([self.pieces[raw[x:y]] for x, y in zip(cuts[a:b], cuts[a + 1:b + 1], strict=True)])
                ids = np.frombuffer(found, np.int32)
                yield ids, np.cumsum(self.sizes[ids], dtype=np.int32)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes of a text: each token is copied to where its offset puts it."""
        sizes = self.sizes[ids]
        return self.tokens[np.repeat(self.places[ids] - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()


_ready: dict[str, Tokenizer] = {}


def _tokenizer(lines: bytes) -> Tokenizer:
    """One tokenizer a worker and file, so that tasks share its cache."""
    name = hashlib.sha256(lines).hexdigest()
    if name not in _ready:
        _ready[name] = Tokenizer(lines)
    return _ready[name]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()),
                                    pa.array(np.concatenate([np.empty(0, np.int32), *arrays])))


def _ranks(spark, path: str):
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())  # a vocabulary file, of a few MB at most


def encode(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Add to every document its token ids and the byte offset at which each token ends.

    A null or empty text has no tokens; rows keep all their columns and repeated rows stay.  Columns of
    ``documents`` named token_ids or token_ends are replaced.  The rank file is read by the driver alone.
    """
    lines = _ranks(documents.sparkSession, ranks_path)
    documents = documents.drop("token_ids", "token_ends")
    schema = StructType([*documents.schema.fields, *(StructField(c, ArrayType(IntegerType())) for c in ("token_ids", "token_ends"))])

    def run(batches):
        tokenizer = _tokenizer(lines.value)
        for batch in batches:
            found = list(tokenizer.encode(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, _lists([x for x, _ in found]), _lists([x for _, x in found])],
                [*batch.schema.names, "token_ids", "token_ends"])

    return documents.mapInArrow(run, schema)


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Replace ``token_ids`` and ``token_ends``, as ``encode`` makes them, by the text they stand for, in ``decoded``."""
    lines = _ranks(tokens.sparkSession, ranks_path)
    kept = tokens.drop("token_ids", "token_ends", "decoded")
    tokens = tokens.select(*(tokens[c] for c in kept.columns), "token_ids", "token_ends")

    def run(batches):
        tokenizer = _tokenizer(lines.value)
        for batch in batches:
            ids, ends = batch.columns[-2:]
            texts_ = [tokenizer.decode(x.values.to_numpy(), y.values.to_numpy()).decode() for x, y in zip(ids, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts_, pa.string())], [*batch.schema.names[:-2], "decoded"])

    return tokens.mapInArrow(run, StructType([*kept.schema.fields, StructField("decoded", StringType())]))


def round_trips(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text and decode its ids: doc_id, n_tokens, and SHA-256 of the ids (decimal, joined by commas) and of the decoded bytes."""
    lines = _ranks(documents.sparkSession, ranks_path)

    def run(batches):
        tokenizer = _tokenizer(lines.value)
        names = [str(i) for i in range(len(tokenizer.sizes))]
        for batch in batches:
            n, ids_digest, text_digest = [], [], []
            for ids, ends in tokenizer.encode(batch.column(1)):
                n.append(len(ids))
                ids_digest.append(hashlib.sha256(",".join([names[i] for i in ids.tolist()]).encode()).hexdigest())
                text_digest.append(hashlib.sha256(tokenizer.decode(ids, ends)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(ids_digest, pa.string()), pa.array(text_digest, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark, tables: str) -> DataFrame:
    """Round trips of all documents with the multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trips(spark.read.parquet(f"{tables}/documents.parquet"), path)
