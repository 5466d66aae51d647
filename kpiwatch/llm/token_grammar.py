"""Token files compressed by a grammar.

A shard holds the token ids of consecutive documents.  Re-Pair compression
replaces frequent pairs of symbols by new symbols, again and again, and keeps
one rule for each.  The length that every symbol expands to is stored too, so
any stretch of tokens can be decoded without the rest.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiwatch.llm.pieces import text_slices
from kpiwatch.llm.tables import read_table, saved

SYMBOLS = 1 << 16     # tokens and rules together: symbols take two bytes
PLACES = 24           # bits by which pairs are looked up
END = 2               # closes every document

#: Characters that may change how their neighbours are put in lower case or composed.
CONTEXT = re.compile("[^\0-\u017f\u2000-\u20cf]")
#: A letter or digit and the mark behind it; the small form of \u0130 ends in a mark of its own.
MARKED = "([0-9A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f])([.,;:!?|*#$%&])"

_HEAD = struct.Struct("<4sIIIIQ")  # magic, alphabet, documents, rules, symbols, tokens


def _pairs(ids: np.ndarray) -> np.ndarray:
    return ids[:-1].astype(np.uint32) << np.uint32(16) | ids[1:]


def _joined(parts: list[bytes], order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids, of two bytes each, of the ``parts`` that ``order`` numbers one after another, and where each of them ends."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 2
    taken = sizes[order]
    ends = np.cumsum(taken)
    shift = (np.cumsum(sizes) - sizes)[order] - (ends - taken)
    return np.frombuffer(b"".join(parts), "<u2")[np.repeat(shift, taken) + np.arange(taken.sum())], ends


def compress(ids: np.ndarray, alphabet: int, least: int = 8, at_once: int = 8192) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and rules (rows of two symbols) for token ids below ``alphabet``.

    Each round counts all pairs and gives the most frequent ones a symbol;
    where two of them overlap, the more frequent wins.  It ends when no pair
    occurs ``least`` times or all symbols are used.
    """
    ids, rules = ids.astype(np.uint16), np.empty((0, 2), np.uint16)
    while len(ids) > 1 and (room := SYMBOLS - alphabet - len(rules)) > 0:
        pairs = _pairs(ids)
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        counts = np.diff(np.append(starts, len(ordered)))
        often = np.flatnonzero(counts >= least)
        if not len(often):
            break
        often = np.sort(often[np.argsort(-counts[often], kind="stable")[:min(room, at_once)]])
        chosen = ordered[starts[often[np.argsort(-counts[often], kind="stable")]]]
        # Priority of the pair at each position, with len(chosen) for pairs that stay.
        place_of = lambda p: (p * np.uint32(0x9E3779B1)) >> np.uint32(32 - PLACES)
        ranks, own = np.zeros(1 << PLACES, np.uint16), np.arange(len(chosen))
        ranks[place_of(chosen)] = own
        rank = ranks[place_of(pairs)]
        priority = np.full(len(pairs) + 2, len(chosen), np.int32)
        np.copyto(priority[1:-1], rank, where=chosen[rank] == pairs)
        for i in np.flatnonzero(ranks[place_of(chosen)] != own):  # the few whose place another pair took
            priority[1:-1][pairs == chosen[i]] = i
        middle = priority[1:-1]
        place = np.flatnonzero((middle < len(chosen)) & (middle <= priority[:-2]) & (middle <= priority[2:]))
        # In a run of one pair, every second position is taken.
        linked = np.append(False, np.diff(place) == 1)
        i = np.arange(len(place))
        place = place[(i - np.maximum.accumulate(np.where(linked, 0, i))) % 2 == 0]
        rules = np.concatenate([rules, np.stack([chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)], axis=1).astype(np.uint16)])
        ids = ids.copy()
        ids[place] = (middle[place] + (alphabet + len(rules) - len(chosen))).astype(np.uint16)
        kept = np.ones(len(ids), bool)
        kept[place + 1] = False
        ids = ids[kept]
    return ids, rules


class Shard:
    """One token file: ``pack`` writes it, the constructor reads it."""

    def __init__(self, data: bytes):
        magic, self.alphabet, documents, rules, symbols, self.tokens = _HEAD.unpack_from(data)
        if magic != b"RPG1":
            raise ValueError("not a token file of this format")
        at = _HEAD.size

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            part = np.frombuffer(data, kind, n, at)
            at += part.nbytes
            return part

        self.doc_ids, self.known = take("<i8", documents), take("u1", documents).astype(bool)
        self.starts = take("<u8", documents + 1)
        self.rules = take("<u2", 2 * rules).reshape(-1, 2)
        self.lengths = np.append(np.ones(self.alphabet, np.uint32), take("<u4", rules))
        self.sequence = take("<u2", symbols)

    @staticmethod
    def pack(doc_ids: list[int | None], documents: list[bytes], alphabet: int) -> bytes:
        """File content for documents given as ids of two bytes each."""
        sequence, rules = compress(np.frombuffer(b"".join(documents), "<u2"), alphabet)
        starts = np.cumsum([0, *(len(d) // 2 for d in documents)])
        lengths = np.ones(alphabet + len(rules), np.uint32)
        for i, (a, b) in enumerate(rules.tolist(), alphabet):
            lengths[i] = lengths[a] + lengths[b]
        return b"".join([
            _HEAD.pack(b"RPG1", alphabet, len(documents), len(rules), len(sequence), int(starts[-1])),
            np.array([d or 0 for d in doc_ids], "<i8").tobytes(), bytes(d is not None for d in doc_ids),
            starts.astype("<u8").tobytes(), rules.astype("<u2").tobytes(), lengths[alphabet:].astype("<u4").tobytes(),
            sequence.astype("<u2").tobytes()])

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Tokens from ``start`` up to ``stop``; only the symbols that cover them are expanded."""
        stop = self.tokens if stop is None else stop
        ends = np.cumsum(self.lengths[self.sequence], dtype=np.int64)
        first, last = np.searchsorted(ends, [start, stop - 1], side="right") if stop > start else (0, -1)
        part, skip = self.sequence[first:last + 1], start - (int(ends[first - 1]) if first else 0)
        texts, used, number = self._expansions(part), np.unique(part), np.zeros(SYMBOLS, np.int32)
        number[used] = np.arange(len(used))
        return _joined([texts[symbol] for symbol in used.tolist()], number[part])[0][skip:skip + stop - start]

    def _expansions(self, symbols: np.ndarray) -> dict[int, bytes]:
        needed, texts = np.zeros(self.alphabet + len(self.rules), bool), {}
        needed[symbols] = True
        for i in range(len(self.rules) - 1, -1, -1):  # a rule uses older symbols only
            if needed[self.alphabet + i]:
                needed[self.rules[i]] = True
        for symbol in np.flatnonzero(needed).tolist():
            texts[symbol] = struct.pack("<H", symbol) if symbol < self.alphabet else b"".join(
                map(texts.__getitem__, self.rules[symbol - self.alphabet].tolist()))
        return texts


class WordEncoder:
    """Turns texts into token ids of two bytes, as the tokenizer file at ``path`` says; ``alphabet`` is the size of its vocabulary.

    The tokenizer treats what stands between spaces and line ends on its own,
    so each such word is encoded once.  Words are remembered between calls;
    beyond ``remembered`` of them the memory starts anew.
    """

    def __init__(self, path: str, remembered: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.alphabet, self.remembered, self.codes = self.tokenizer.get_vocab_size(), remembered, {}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.closes = np.zeros(self.alphabet, bool)  # tokens that end a word
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.codes) > self.remembered:
            self.codes = {}
        # The tokenizer ignores case, and parts a letter or digit from a mark behind it: both leave fewer different words.
        lowered = pa.array([t if CONTEXT.search(t) else t.lower() for t in texts], pa.string())
        parted = pc.replace_substring_regex(pc.replace_substring(lowered, "\n", " "), MARKED, r"\1 \2")
        words = pc.split_pattern(parted, " ")
        numbered = words.values.dictionary_encode()
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in distinct if word not in self.codes]
        plain = [word for word in new if word.isalpha()]
        self.codes.update(zip(plain, self._lines(plain)))
        mixed = [word for word in new if not word.isalpha()]
        self.codes.update(zip(mixed, self._words(mixed)))
        ids, ends = _joined([self.codes[word] for word in distinct], numbered.indices.to_numpy())
        cuts = np.append(0, ends)[words.offsets.to_numpy()].tolist()
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    def _lines(self, words: list[str], width: int = 100) -> list[bytes]:
        """Codes of words of letters only, encoded as lines of text: faster, if the tokens show where each word ends."""
        coded = []
        for start in range(0, len(words), 20_000):
            part = words[start:start + 20_000]
            lines = [" ".join(part[i:i + width]) for i in range(0, len(part), width)]
            found = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
            ids = np.concatenate([np.array(line.ids, "<u2") for line in found])
            cuts = np.append(0, np.flatnonzero(self.closes[ids]) + 1)
            coded += _cut(ids, cuts) if len(cuts) == len(part) + 1 else self._words(part)
        return coded

    def _words(self, words: list[str]) -> list[bytes]:
        coded = []
        for start in range(0, len(words), 20_000):
            part = words[start:start + 20_000]
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            coded += _cut(np.array(found.ids, "<u2"), np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(part) + 1)))
        return coded


def _cut(ids: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    data, cuts = ids.tobytes(), (2 * cuts).tolist()
    return [data[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_token_files(documents: DataFrame, tokenizer: str, tokens: int = 4_000_000) -> DataFrame:
    """Encode all texts and save them in shards of about ``tokens`` tokens, in ascending ``doc_id`` order.

    Returns the saved table: ``part`` and ``number`` order the shards,
    ``n_tokens`` counts their tokens, ``file`` is their content.  A null text
    counts as empty and has only the closing token; null ids come first; rows
    with equal ids stay together.  An empty table gives an empty result.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        end, number, ids, coded, held = struct.pack("<H", END), 0, [], [], 0

        def shard() -> pd.DataFrame:
            return pd.DataFrame({"part": [part], "number": [number], "n_tokens": [held],
                                 "file": [Shard.pack(ids, coded, encoder.alphabet)]})

        for batch in batches:
            texts = batch["text"].tolist()
            doc_ids = [None if null else int(i) for i, null in zip(batch["doc_id"], batch["null_id"])]
            for cut in text_slices(texts):
                for doc_id, code in zip(doc_ids[cut], encoder(texts[cut])):
                    ids.append(doc_id)
                    coded.append(code + end)
                    held += len(code) // 2 + 1
                    if held >= tokens:
                        yield shard()
                        number, ids, coded, held = number + 1, [], [], 0
        if ids:
            yield shard()

    rows = documents.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"),
                            F.col("doc_id").isNull().alias("null_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange(F.desc("null_id"), "doc_id").sortWithinPartitions(F.desc("null_id"), "doc_id")
    return saved(ordered.mapInPandas(pack, "part int, number int, n_tokens long, file binary"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (tokens before it), ``n_tokens`` and the checksum of its ids."""
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("size").over(earlier(Window.orderBy("part"))), F.lit(0)).alias("base"))
    within = F.coalesce(F.sum("n_tokens").over(earlier(Window.partitionBy("part").orderBy("number"))), F.lit(0))
    places = files.select("part", "number", within.alias("within")).join(bases, "part")
    placed = files.join(places.select("part", "number", (F.col("base") + F.col("within")).alias("base")), ["part", "number"])

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for base, data in zip(batch["base"], batch["file"]):
                shard = Shard(data)
                ids, starts = shard.read().astype("<u4"), shard.starts.astype(np.int64)
                yield pd.DataFrame({
                    "doc_id": pd.array(shard.doc_ids, "Int64").copy() if shard.known.all() else
                    pd.array([int(d) if k else None for d, k in zip(shard.doc_ids, shard.known)], "Int64"),
                    "start": base + starts[:-1], "n_tokens": np.diff(starts),
                    "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, starts[1:])]})

    return placed.select("base", "file").mapInPandas(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of all documents and return what reading them back gives.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(read_table(spark, data_dir, "documents"), tokenizer))
