"""Byte-level BPE with a queue of merge ranks.

All new pieces of a batch are merged together.  Their bytes form one linked
list; for each merge rank a bucket holds the positions where that merge
applies, and a bitmap of three levels finds the lowest rank in use with a few
find-first-set steps.  Entries whose pair has changed meanwhile are skipped.
The work for a piece grows with its length, not with its square, which suits
very long pieces.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm.pieces import PieceEncoder, text_slices
from kpiwatch.llm.tables import read_table

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of text that are encoded at once, and chunks whose ids are kept for the next texts: they bound the memory.
CHARACTERS, REMEMBERED = 4_000_000, 150_000

#: White space and what follows it up to the next: no token crosses these chunks, and they are fast to find.
CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def _is_space(character: str) -> bool:
    """White space as the split pattern knows it, without the separators U+001C to U+001F."""
    return character.isspace() and not "\x1c" <= character <= "\x1f"


def _distinct(x: np.ndarray) -> np.ndarray:
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) > 1 else x


class RankQueue:
    """Buckets of positions by rank; ``pop`` takes the lowest rank's bucket."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self.words, self.blocks, self.top = [0] * (ranks // 64 + 1), [0] * (ranks // 4096 + 1), 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        self.buckets[rank].append(positions)
        self.words[rank >> 6] |= 1 << (rank & 63)
        self.blocks[rank >> 12] |= 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, np.ndarray]:
        first = lambda bits: (bits & -bits).bit_length() - 1
        block = first(self.top)
        word = block << 6 | first(self.blocks[block])
        rank = word << 6 | first(self.words[word])
        self.words[word] &= self.words[word] - 1
        if not self.words[word]:
            self.blocks[block] &= self.blocks[block] - 1
            if not self.blocks[block]:
                self.top &= self.top - 1
        return rank, np.concatenate(self.buckets.pop(rank))


class Vocabulary:
    """Tokens by rank, and the rank that each pair of tokens merges into."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = np.array([(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                          if t[:i] in ranks and t[i:] in ranks], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.merged = keys[order], pairs[order, 2]
        # Tokens whose making can open a merge of lower rank, which then comes first in its piece.
        self.revisits = np.zeros(len(self.tokens), bool)
        for side in (0, 1):
            self.revisits[pairs[pairs[:, 2] < pairs[:, side], side]] = True

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or -1; an id of -1 merges with nothing."""
        if not len(self.keys):
            return np.full(len(left), -1)
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.merged[at], -1)

    def _until_revisit(self, r, at, ids, after, before, piece) -> tuple[np.ndarray, np.ndarray]:
        """Split merges into those to do now and those that wait: a merge may make way for one of lower rank."""
        end = after[after[at]]
        left = before[at]
        joined = np.append(False, end[:-1] == at[1:])
        new = np.full(len(at), r)
        opens = [self.rank(np.where(joined, r, ids[left]), new), self.rank(new, ids[end])]
        lower = np.any([(x >= 0) & (x < r) for x in opens], axis=0)
        if not lower.any():
            return at, at[:0]
        first = np.append(True, np.diff(piece[at]) != 0)
        seen = np.cumsum(lower) - lower  # openings before each merge, from which those of earlier pieces are taken
        wait = seen > np.maximum.accumulate(np.where(first, seen, 0))
        return at[~wait], at[wait]

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as little-endian unsigned 32-bit integers."""
        n = sum(map(len, pieces))
        if not n:
            return [b""] * len(pieces)
        piece = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        ids = np.append(self.bytes[np.frombuffer(b"".join(pieces), np.uint8)], -1)
        # Position n stands for the end of every piece.
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        edge = np.flatnonzero(np.diff(piece))
        after[edge], before[edge + 1], after[n], before[0] = n, n, n, n
        rank, queue = np.full(n + 1, -1), RankQueue(len(self.tokens))

        def refresh(at: np.ndarray) -> None:
            rank[at] = found = self.rank(ids[at], ids[after[at]])
            at, found = at[found >= 0], found[found >= 0]
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(np.diff(found)) + 1
            for r, some in zip(found[np.append(0, cuts)].tolist() if len(found) else [], np.split(at, cuts)):
                queue.push(r, some)

        refresh(np.arange(n))
        while queue.top:
            r, at = queue.pop()
            at = _distinct(at[rank[at] == r])
            if not len(at):
                continue
            if len(at) > 1:  # in a run such as aaaa, every second pair is taken
                linked = np.append(False, after[at[:-1]] == at[1:])
                if linked.any():
                    i = np.arange(len(at))
                    at = at[(i - np.maximum.accumulate(np.where(linked, 0, i))) % 2 == 0]
                if self.revisits[r]:
                    at, later = self._until_revisit(r, at, ids, after, before, piece)
                    if len(later):
                        queue.push(r, later)
            gone = after[at]
            ids[at], ids[gone], rank[gone] = r, -1, -1
            after[at] = after[gone]
            before[after[at]] = at
            again = np.append(at, before[at])
            refresh(_distinct(again[again < n]))
        kept = np.flatnonzero(ids[:n] >= 0)
        flat = ids[kept].astype("<u4").tobytes()
        ends = [0, *(4 * np.searchsorted(piece[kept], np.arange(1, len(pieces) + 1))).tolist()]
        return [flat[a:b] for a, b in zip(ends, ends[1:])]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: one token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


@lru_cache(maxsize=2)
def text_encoder(path: str, pattern: str = PATTERN) -> PieceEncoder:
    """Encoder of texts to little-endian unsigned 32-bit token ids."""
    vocabulary, split = load_vocabulary(path), regex.compile(pattern).findall

    def encode(chunks: list[str]) -> list[bytes]:
        # Chunks that start with white space and end with other text split alike when they are joined.
        joined = [c for c in chunks if _is_space(c[0]) and not _is_space(c[-1])]
        alone = [c for c in chunks if not _is_space(c[0]) or _is_space(c[-1])]
        together = split("".join(joined))
        apart = [split(c) for c in alone]
        distinct = list(dict.fromkeys(chain(together, *apart)))
        codes = dict(zip(distinct, vocabulary.encode([p.encode() for p in distinct])))
        coded = [codes[p] for p in together]
        flat, ends = b"".join(coded), np.cumsum([0, *map(len, coded)])
        at = np.searchsorted(np.cumsum([0, *map(len, together)]), np.cumsum([0, *map(len, joined)]))
        cuts = ends[at].tolist()
        done = dict(zip(joined, (flat[i:j] for i, j in zip(cuts, cuts[1:]))))
        done.update((c, b"".join(map(codes.__getitem__, p))) for c, p in zip(alone, apart))
        return [done[c] for c in chunks]

    return PieceEncoder(CHUNK.findall, encode, REMEMBERED)


def _encoded(texts: pd.Series, ranks: str) -> Iterator[bytes]:
    encoder, texts = text_encoder(ranks), texts.tolist()
    for part in text_slices(texts, CHARACTERS):
        yield from encoder(texts[part])


def encode_documents(documents: DataFrame, ranks: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``documents`` with the column ``ids``: token ids as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids.  All rows and other columns
    stay; a column already named ``ids`` is replaced.
    """
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_encoded(texts, ranks)), dtype=object)

    return documents.withColumn(ids, encode(F.coalesce(text, F.lit(""))))


def decode_documents(documents: DataFrame, ranks: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``documents`` with the column ``decoded``: the bytes that the token ids stand for."""
    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        vocabulary = load_vocabulary(ranks)
        return pd.Series([vocabulary.decode(np.frombuffer(row, "<u4")) for row in rows], dtype=object)

    return documents.withColumn(decoded, decode(F.coalesce(ids, F.lit(b""))))


def token_checksums(documents: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """``documents`` with ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``: each text is encoded and decoded again.

    The checksums are those of the ids as little-endian unsigned 32-bit
    integers and of the decoded bytes.  A null text counts as empty.  All rows
    and other columns stay; columns with the new names are replaced.
    """
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def check(texts: pd.Series) -> pd.DataFrame:
        decode, sha = load_vocabulary(ranks).decode, lambda data: hashlib.sha256(data).hexdigest()
        return pd.DataFrame([(len(ids) // 4, sha(ids), sha(decode(np.frombuffer(ids, "<u4")))) for ids in _encoded(texts, ranks)],
                            columns=names)

    found = documents.drop(*names).withColumn("__found", check(F.coalesce(text, F.lit(""))))
    return found.select("*", "__found.*").drop("__found")


def byte_tokens(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Token counts and checksums of every document's ids and of the text decoded from them.

    ``ranks`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = read_table(spark, data_dir, "documents")
    return token_checksums(documents.select("doc_id", "text"), ranks).drop("text")
