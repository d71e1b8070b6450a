"""Byte-level BPE encoding and decoding with the ``tokenizers`` library over Arrow batches.

A vocabulary is a rank file: one token per line, its bytes in base64 and its rank.  The library
merges characters rather than bytes, so each byte is written as a printable character of its own;
the same table, reversed, turns token ids back into bytes.  Decoding joins bytes before it reads
them as UTF-8, so a character split over several tokens comes back whole.

Texts are first split into pieces: English contractions, and runs of letters, of digits and of
other signs, each with the space before it.  Pieces never merge with each other, so each distinct
piece is encoded once and the result is used wherever it occurs.
"""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.batches import span_hashes, text_slices
from larder.tables import load

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: A worker forgets its encoded pieces when it knows so many.
KNOWN_PIECES = 600_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable Latin-1, else one from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes):
    """(merging model, bytes of each id) for the content of a rank file; made once per worker."""
    from tokenizers import models

    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    characters = byte_characters()
    written = {token: "".join(characters[b] for b in token) for token in tokens}
    merges = []
    for token in sorted(tokens, key=tokens.get):
        # Any two tokens that form this one may merge into it, at its rank.
        halves = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in tokens and token[i:] in tokens]
        merges += [(written[a], written[b]) for a, b in halves]
    model = models.BPE({written[t]: rank for t, rank in tokens.items()}, merges, cache_capacity=0, ignore_merges=True)
    by_id = [b""] * (max(tokens.values(), default=-1) + 1)
    for token, rank in tokens.items():
        by_id[rank] = token
    return model, by_id


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every character: 0 white space, 1 letter, 2 number, 3 anything else."""
    kinds = np.full(0x110000, 3, np.int8)
    assigned = 0x33480  # no letters or numbers from here on
    kinds[:assigned] = np.fromiter(({"L": 1, "N": 2}.get(unicodedata.category(chr(c))[0], 3) for c in range(assigned)),
                                   np.int8, assigned)
    kinds[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = 0
    return kinds


def piece_starts(characters: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pieces begin in the code points of several texts that stand one after the other.

    ``text_starts`` may repeat a position or name the end, as empty texts do.
    """
    count = len(characters)
    kind = _kinds()[characters]
    first = np.zeros(count + 4, bool)
    first[text_starts] = True
    begins = first[:count].copy()
    changes = kind[1:] != kind[:-1]
    # A single space belongs to the run after it; the last of several white-space characters stands alone.
    begins[1:] |= changes & (characters[:-1] != 0x20)
    begins[1:] |= changes & (kind[1:] == 0)
    begins[:-1] |= (kind[:-1] == 0) & (kind[1:] != 0) & ~first[1:count]
    quotes = np.flatnonzero((characters == ord("'")) & begins)
    after = np.concatenate([characters, np.zeros(3, characters.dtype)])
    one, two = after[quotes + 1], after[quotes + 2]
    size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
    for pair in ("re", "ve", "ll"):
        size[(one == ord(pair[0])) & (two == ord(pair[1])) & ~first[quotes + 2]] = 2
    size[first[quotes + 1]] = 0
    quotes, size = quotes[size > 0], size[size > 0]
    begins[quotes + 1] = False
    ends = quotes + 1 + size
    begins[ends[ends < count]] = True
    return np.flatnonzero(begins)


class _Encoder:
    """Encodes slices of texts; remembers the tokens of the pieces it has met."""

    def __init__(self, ranks: bytes, offsets: bool = False):
        self.model, _ = vocabulary(ranks)
        self.characters = dict(enumerate(byte_characters()))
        self.offsets = offsets
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.sizes = np.empty(0, np.int64)
        #: Ids and, with offsets, starts and ends of the tokens of all known pieces.
        self.tokens = [np.empty(0, np.int32) for _ in range(3 if self.offsets else 1)]

    def _places(self, piece: str, tokens: list) -> tuple[list[int], list[int]]:
        """Each token's first character and the end of its last, within the piece."""
        place = [i for i, c in enumerate(piece) for _ in range(len(c.encode()))]
        ends = np.cumsum([len(t.value) for t in tokens]).tolist()
        return [place[a] for a in [0, *ends[:-1]]], [place[b - 1] + 1 for b in ends]

    def _learn(self, keys: list[int], pieces: list[str]) -> None:
        found: list[list[int]] = [[] for _ in self.tokens]
        sizes = []
        for key, piece in zip(keys, pieces, strict=True):
            tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(self.characters))
            self.known[key] = len(self.known)
            sizes.append(len(tokens))
            found[0] += [t.id for t in tokens]
            if self.offsets:
                starts, ends = self._places(piece, tokens)
                found[1] += starts
                found[2] += ends
        self.sizes = np.concatenate([self.sizes, sizes]).astype(np.int64)
        self.tokens = [np.concatenate([old, np.array(new, np.int32)]) for old, new in zip(self.tokens, found, strict=True)]

    def encode(self, texts: list[bytes]) -> list[pa.Array]:
        """Lists of ids per text; with offsets also lists of starts and ends in characters."""
        decoded = [t.decode() for t in texts]
        whole = "".join(decoded)
        bounds = np.cumsum([0, *map(len, decoded)])
        if not whole:
            return [pa.array([[]] * len(texts), pa.list_(pa.int32())) for _ in self.tokens]
        points = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        starts = piece_starts(points, bounds)
        ends = np.append(starts[1:], len(points))
        distinct, where, inverse = np.unique(span_hashes(points.astype(np.uint64) + np.uint64(1), starts, ends),
                                             return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        keys = distinct.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        self._learn([keys[i] for i in new], [whole[a:b] for a, b in zip(starts[where[new]].tolist(), ends[where[new]].tolist(), strict=True)])
        piece = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[inverse]
        sizes = self.sizes[piece]
        total = np.concatenate([[0], np.cumsum(sizes)])
        take = np.arange(total[-1]) + np.repeat((np.cumsum(self.sizes) - self.sizes)[piece] - total[:-1], sizes)
        cuts = pa.array(total[np.searchsorted(starts, bounds)].astype(np.int32))
        columns = [tokens[take] for tokens in self.tokens]
        if self.offsets:
            shift = np.repeat(starts - bounds[np.searchsorted(bounds, starts, side="right") - 1], sizes).astype(np.int32)
            columns[1:] = [c + shift for c in columns[1:]]
        return [pa.ListArray.from_arrays(cuts, pa.array(c)) for c in columns]


def _encode(ranks, offsets: bool):
    def run(batches):
        encoder = _Encoder(ranks.value, offsets)
        for batch, texts in text_slices(batches, limit=4_000_000):
            columns = encoder.encode(texts)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "ids", "starts", "ends"][:len(columns) + 1])
    return run


def _decode(ranks):
    def run(batches):
        _, by_id = vocabulary(ranks.value)
        for batch in batches:
            decoded = [b"".join([by_id[i] for i in ids or ()]).decode(errors="replace") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(decoded, pa.string())], ["id", "text"])
    return run


def _ranks(spark: SparkSession, rank_file: str):
    """The rank file's content as a broadcast; a vocabulary is about a megabyte, whatever the corpus."""
    with open(rank_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
           offsets: bool = False) -> DataFrame:
    """One row per row of ``docs``: its id and the token ``ids`` of its whole text.

    With ``offsets``, ``starts`` and ``ends`` give each token's place in characters; tokens that
    share a split character share its place.  Control strings in a text are ordinary text.  Null
    and empty texts give an empty list.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>" + ", starts array<int>, ends array<int>" * offsets
    return rows.mapInArrow(_encode(_ranks(docs.sparkSession, rank_file), offsets), schema).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, rank_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per row of ``encoded``: its id and the decoded ``text``.

    Null or empty ids give an empty text.  Bytes that are no UTF-8, as when a list of ids ends
    inside a character, become replacement characters.
    """
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(_decode(_ranks(encoded.sparkSession, rank_file)),
                           f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)


def _digests(ranks):
    """Encodes, decodes again and keeps the two digests, so token lists need not leave the worker."""
    def run(batches):
        _, by_id = vocabulary(ranks.value)
        names = [str(i) for i in range(len(by_id))]
        for batch in _encode(ranks, False)(batches):
            ids = [row.tolist() for row in map(np.asarray, batch.column("ids").to_numpy(zero_copy_only=False))]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([len(row) for row in ids], pa.int64()),
                pa.array([hashlib.sha256(",".join([names[i] for i in row]).encode()).hexdigest() for row in ids]),
                pa.array([hashlib.sha256(b"".join([by_id[i] for i in row])).hexdigest() for row in ids])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def run_encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them.

    The vocabulary comes from the folder that the environment variable TOKENIZER_DIR names.
    """
    rows = load(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    ranks = _ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return rows.mapInArrow(_digests(ranks), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
