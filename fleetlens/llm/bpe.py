"""Byte-pair encoding and decoding with a given vocabulary file.

The distinct words of a batch go into a trie. Walking it depth first, each
node gets the last token of its prefix's encoding: the one suffix of the
prefix that is a token and may follow the last token of what comes before it.
The encoding of a shared prefix is so computed once, and a word's encoding is
read off its leaf. Two tokens may follow each other when merging their joined
symbols by rank gives the same two tokens again, which the symbols along their
border decide.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.sources.tables import read_table

KNOWN_PIECES = 500_000
#: The rank of a merge that does not exist.
NEVER = 1 << 60
#: Latin letters and at most one full stop or comma: most pieces of a text.
_SIMPLE = re.compile("([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([.,]?)")
#: Python splits at these too, the vocabulary's pattern does not.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"


class TrieEncoder:
    """Encodes and decodes texts as the vocabulary file lays down, without
    adding special tokens. Remembers about ``KNOWN_PIECES`` pieces
    between white space; what it forgets is encoded again."""

    def __init__(self, vocabulary: str):
        whole = json.loads(vocabulary)
        model = whole["model"]
        self.library = Tokenizer.from_str(vocabulary)
        self.end = model["end_of_word_suffix"] or ""
        self.ids = {token: at.to_bytes(4, "little") for token, at in model["vocab"].items()}
        self.ranks = {tuple(pair) if isinstance(pair, list) else tuple(pair.split(" ")): rank
                      for rank, pair in enumerate(model["merges"])}
        self.longest = max(map(len, self.ids))
        special = {t["content"]: t["id"] for t in whole["added_tokens"]}
        self.special = {token: at.to_bytes(4, "little") for token, at in special.items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.tokens = [""] * (max([*model["vocab"].values(), *special.values()]) + 1)
        for token, at in [*model["vocab"].items(), *special.items()]:
            self.tokens[at] = token
        self.letters = {ord(chr(b)): self.library.pre_tokenizer.pre_tokenize_str(x)[0][0][i]
                        for x in map(chr, range(0xC0, 0x100)) if x.isalpha()
                        for i, b in enumerate(x.encode())}
        self.plain = [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(
            self.library.normalizer.normalize_str("Ab."))] == ["ab", "."]
        self.edges: dict[str, tuple] = {}
        self.follows: dict[tuple[str, str], bool] = {}
        self.pieces: dict[str, bytes] = {}

    def _symbols(self, token: str) -> list[str]:
        if self.end and token.endswith(self.end) and len(token) > len(self.end):
            bare = token[:-len(self.end)]
            return [*bare[:-1], bare[-1] + self.end]
        return list(token)

    def _next_merge(self, symbols: list[str]) -> tuple[int, int]:
        return min((self.ranks.get(pair, NEVER), i)
                   for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)))

    def _merged(self, symbols: list[str]) -> list[str]:
        """Plain merging by rank, for short runs of symbols."""
        while len(symbols) > 1:
            rank, at = self._next_merge(symbols)
            if rank == NEVER:
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
        return symbols

    def _edges(self, token: str) -> tuple[list, list, bool, bool]:
        """How a token grows when it is merged by itself: the symbols that its left
        end has one after the other, each with the rank of the merge that takes it,
        those of its right end, whether it becomes whole, and whether ranks only rise."""
        if (known := self.edges.get(token)) is None:
            symbols, rises, latest = self._symbols(token), True, -1
            left, right = [[symbols[0], NEVER]], [[symbols[-1], NEVER]]
            while len(symbols) > 1:
                rank, at = self._next_merge(symbols)
                if rank == NEVER:
                    break
                rises, latest = rises and rank >= latest, rank
                for side, end in ((left, 0), (right, len(symbols) - 2)):
                    if at == end:
                        side[-1][1] = rank
                        side.append([symbols[at] + symbols[at + 1], NEVER])
                symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
            known = self.edges[token] = left, right, len(symbols) == 1, rises
        return known

    def _may_follow(self, before: str, token: str) -> bool:
        """Whether ``token`` stays whole after ``before`` (empty: at the start): no two
        symbols that ever meet at their border merge before one of them is taken by its
        own side. Of equal ranks the merge further left comes first."""
        known = self.follows.get((before, token))
        if known is None:
            known = self._stays(before, token)
            if len(self.follows) > 4 * KNOWN_PIECES:
                self.follows.clear()
            self.follows[before, token] = known
        return known

    def _stays(self, before: str, token: str) -> bool:
        ahead, _, whole, steady = self._edges(token)
        if not before:
            return whole
        _, behind, whole_before, steady_before = self._edges(before)
        if not (steady and steady_before):
            return self._merged(self._symbols(before) + self._symbols(token)) == [before, token]
        i = j = 0
        while whole and whole_before:
            (a, a_taken), (b, b_taken) = behind[i], ahead[j]
            joined = self.ranks.get((a, b), NEVER)
            if joined < a_taken and joined <= b_taken:
                return False
            if a_taken == b_taken == NEVER:
                return True
            if a_taken <= b_taken:
                i += 1
            else:
                j += 1
        return False

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Token ids, four little-endian bytes each, of words spelt in the
        vocabulary's alphabet. Sorted words are the leaves of their trie in
        depth-first order. ``last`` and ``begins`` hold the branch that is being
        walked: the last token of every prefix and where it begins, from which a
        word's encoding is read backwards."""
        ids, follow, longest = self.ids, self.follows.get, self.longest
        out, last, begins, before = {}, [""], [0], ""
        for word in sorted(words):
            size, shared = len(word) - 1, 0
            for one, two in zip(before, word[:-1], strict=False):
                if one != two:
                    break
                shared += 1
            del last[shared + 1:], begins[shared + 1:]
            for depth in range(shared + 1, size + 2):
                end = self.end if depth > size else ""
                for k in range(max(0, depth - longest), depth):
                    token = word[k:depth] + end
                    if token in ids:
                        whole = follow((last[k], token))
                        if self._may_follow(last[k], token) if whole is None else whole:
                            break
                else:
                    raise ValueError(f"the vocabulary cannot spell {word[:depth]!r}")
                if depth <= size:
                    last.append(token)
                    begins.append(k)
            codes = [ids[token]]
            while k:
                codes.append(ids[last[k]])
                k = begins[k]
            out[word] = b"".join(reversed(codes))
            before = word[:-1]
        return out

    def _split(self, text: str) -> list[str]:
        if any(c in text for c in _NOT_SPACE):
            return re.split(r"[ \t\n\r]+", text)
        return text.split()

    def _spelt(self, piece: str) -> list[str | bytes]:
        """The words of a piece in the vocabulary's alphabet, as the library
        normalises and cuts them, and the ids of special tokens."""
        if self.plain and (simple := _SIMPLE.fullmatch(piece)):
            word = simple[1].lower()
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(self.letters)
            return [word, simple[2]] if simple[2] else [word]
        parts: list[str | bytes] = []
        for part in self.marks.split(piece) if self.marks else [piece]:
            if part in self.special:
                parts.append(self.special[part])
            elif part:
                clean = self.library.normalizer.normalize_str(part)
                parts += [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(clean)]
        return parts

    def _learn(self, pieces: set[str]) -> None:
        spelt = {piece: self._spelt(piece) for piece in pieces}
        words = self.encode_words({w for ws in spelt.values() for w in ws if isinstance(w, str)})
        for piece, parts in spelt.items():
            self.pieces[piece] = b"".join([words[w] if isinstance(w, str) else w for w in parts])

    def forget(self) -> None:
        """Free what was learnt from texts; only the vocabulary stays in memory."""
        self.pieces, self.follows, self.edges = {}, {}, {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [self._split(text) for text in texts]
        if len(self.pieces) > KNOWN_PIECES:
            self.pieces.clear()
        self._learn(set().union(*split) - self.pieces.keys())
        return [np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), "<u4")
                for pieces in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for, special tokens included."""
        tokens = list(map(self.tokens.__getitem__, ids.tolist()))
        decoder = self.library.decoder
        return decoder.decode(tokens) if decoder else " ".join(tokens)


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> TrieEncoder:
    """One encoder for each Python worker."""
    return TrieEncoder(vocabulary)


def vocabulary_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The text of a vocabulary file; ``TOKENIZER_DIR`` names the default folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
            text_col: str = "text", digests: bool = False) -> DataFrame:
    """One row per document: ``id_col``, ``n_tokens``, and either ``ids`` and
    ``decoded`` or, with ``digests``, ``ids_sha256`` and ``decoded_sha256``.

    Null texts count as empty: no tokens, and an empty decoded text. Rows that
    repeat an id are encoded each; other columns are ignored; an empty table
    gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(shared.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                sizes, first, second = [], [], []
                texts = [x or "" for x in part.column(1).to_pylist()]
                for ids in code.encode(texts):
                    text = code.decode(ids)
                    sizes.append(len(ids))
                    first.append(hashlib.sha256(ids).hexdigest() if digests else ids)
                    second.append(hashlib.sha256(text.encode()).hexdigest() if digests else text)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()),
                     pa.array(first, pa.string() if digests else pa.list_(pa.int64())),
                     pa.array(second, pa.string())], [id_col, "n_tokens", *names])
        # The Python worker goes on to other tasks and may idle beside other stages.
        code.forget()
        pa.default_memory_pool().release_unused()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, f"`{id_col}` {kind}, n_tokens long, "
             f"{names[0]} {'string' if digests else 'array<long>'}, {names[1]} string")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of the stored documents' ids and decoded texts."""
    return encoded(read_table(spark, root, "documents"), vocabulary_file(), digests=True)
