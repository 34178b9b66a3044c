"""Byte-pair encoding and decoding as streams with constant memory.

A merge list decides a token boundary from a limited stretch of text to the
right of it. That stretch, the sufficient lookahead, follows from the merge
list alone. The encoder therefore holds a short buffer and hands out every
token that lies further back than the lookahead; nothing that follows can
change it. The decoder turns token bytes into text with an incremental UTF-8
state machine.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import struct
import unicodedata
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from sightline.llm.corpus import read_corpus, text_blocks
from sightline.session import ship_package

VOCABULARY = "word_bpe_49k.json"
END_OF_WORD = "</w>"
CACHED_PIECES = 400_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    moved = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(moved)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """How many characters after a token can still decide whether it stays as it is.

    A token is lost when its last part is merged with what follows before the
    token is complete. That merge in turn needs its right part intact, and so
    on, each time with an earlier merge. ``reach`` of a merge is the length of
    the longest such chain; merges are taken in order, so chains are known.
    """
    size = lambda token: len(token.removesuffix(END_OF_WORD))
    parts = {}                                    # token: (its last part, rank)
    taking = defaultdict(lambda: ([], []))        # left part: ranks, longest reach so far

    def reach(token: str, before: int) -> int:
        longest = 0
        while token:
            ranks, reaches = taking[token] if token in taking else ((), ())
            if k := bisect_left(ranks, before):
                longest = max(longest, reaches[k - 1])
            token, before = parts.get(token, ("", 0))
        return longest

    for rank, (left, right) in enumerate(merges):
        far = size(right) + reach(right, rank)
        parts.setdefault(left + right, (right, rank))
        ranks, reaches = taking[left]
        ranks.append(rank)
        reaches.append(max(far, reaches[-1] if reaches else 0))
    return max((reaches[-1] for _, reaches in taking.values() if reaches), default=0)


class Encoder(dict):
    """Token ids of word pieces, as bytes of little-endian 32-bit numbers.

    Looked up by piece; ids of recent pieces are remembered, up to a limit.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
                  for m in spec["model"]["merges"]]
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pattern = regex.compile(next(
            p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
            if p["type"] == "Split"))
        self.specials = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.characters = byte_characters()

    def merged(self, symbols: list[str]) -> list[str]:
        """``symbols`` after all merges, the earliest merge of the list first."""
        symbols, rank, never = list(symbols), self.ranks.get, len(self.ranks)
        ranked = [rank(pair, never) for pair in zip(symbols, symbols[1:])]
        while ranked and (best := min(ranked)) < never:
            i = ranked.index(best)
            symbols[i] += symbols.pop(i + 1)
            del ranked[i]
            if i:
                ranked[i - 1] = rank((symbols[i - 1], symbols[i]), never)
            if i < len(ranked):
                ranked[i] = rank((symbols[i], symbols[i + 1]), never)
        return symbols

    def tokens(self, data: Iterable[int]) -> Iterator[str]:
        """Tokens of one piece given as bytes, each handed out once it is stable."""
        held: list[str] = []
        room = 2 * self.lookahead + 64
        for byte in data:
            if len(held) >= room:
                done, stable = 0, len(held) - self.lookahead
                for token in self.merged(held):
                    if done + len(token) > stable:
                        break
                    done += len(token)
                    yield token
                held = held[done:]
                room = max(2 * self.lookahead + 64, len(held) + 64)
            held.append(self.characters[byte])
        if held:
            held[-1] += END_OF_WORD
            yield from self.merged(held)

    def __missing__(self, piece: str) -> bytes:
        ids = [self.ids[t] for t in self.tokens(piece.encode())]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 64:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def pieces(self, text: str) -> list[str]:
        # Capital sigma is lowered without regard to its place in the word.
        return self.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, text: str) -> bytes:
        """Ids of ``text``; special tokens written out in it get their own ids."""
        if self.specials is None or "<|" not in text:
            return b"".join(map(self.__getitem__, self.pieces(text)))
        return b"".join(
            struct.pack("<I", self.special[part]) if part in self.special
            else b"".join(map(self.__getitem__, self.pieces(part)))
            for part in self.specials.split(text))


class Decoder:
    """Text of token ids, in pieces: feed any number of ids at a time.

    ``spelled``: tokens as the vocabulary spells them, separated by blanks,
    which is how a vocabulary without a decoding rule is shown. Otherwise the
    bytes that tokens stand for, with a blank after each word.
    """

    def __init__(self, encoder: Encoder, spelled: bool = False) -> None:
        names = {i: t for t, i in (encoder.ids | encoder.special).items()}
        byte_of = {c: bytes([b]) for b, c in enumerate(encoder.characters)}
        self.bytes_of = [b""] * (max(names) + 1)
        for i, name in names.items():
            if spelled:
                self.bytes_of[i] = name.encode()
            elif i in encoder.special.values():
                self.bytes_of[i] = name.encode() + b" "
            else:
                self.bytes_of[i] = (b"".join(byte_of[c] for c in name.removesuffix(END_OF_WORD))
                                    + b" " * name.endswith(END_OF_WORD))
        self.separator = b" " if spelled else b""
        self.restart()

    def restart(self) -> None:
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        self.begun = False

    def feed(self, ids: list[int], last: bool = False) -> str:
        data = self.separator.join([self.bytes_of[i] for i in ids])
        if self.begun and ids:
            data = self.separator + data
        self.begun |= bool(ids)
        return self.state.decode(data, last)

    def chunks(self, packed: bytes, size: int = 1 << 16) -> Iterator[str]:
        """Text of packed ids in bounded pieces."""
        ids = np.frombuffer(packed, "<u4")
        self.restart()
        for start in range(0, len(ids), size):
            yield self.feed(ids[start:start + size].tolist())
        yield self.feed([], last=True)


@lru_cache(maxsize=2)
def coder(path: str, spelled: bool) -> tuple[Encoder, Decoder]:
    encoder = Encoder(path)
    return encoder, Decoder(encoder, spelled)


def _each_text(batches, path: str, spelled: bool):
    encoder, decoder = coder(path, spelled)
    for batch in batches:
        texts = batch["text"].fillna("").tolist()
        for start, stop in text_blocks(texts):
            yield batch.iloc[start:stop], map(encoder.encode, texts[start:stop]), decoder


def encoded(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids, text): ids of whole texts and the text that they decode to.

    NULL and empty texts have no tokens and decode to empty text. Repeated
    rows are encoded alike.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        for rows, packed, decoder in _each_text(batches, path, False):
            packed = list(packed)
            yield pd.DataFrame({
                "doc_id": rows["doc_id"], "n_tokens": [len(p) // 4 for p in packed],
                "token_ids": [np.frombuffer(p, "<u4").astype("int32") for p in packed],
                "text": ["".join(decoder.chunks(p)) for p in packed]})
    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_tokens long, token_ids array<int>, text string")


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 sums of its ids and of its decoded text."""
    ship_package(docs.sparkSession)

    def text_sum(decoder: Decoder, packed: bytes) -> str:
        total = hashlib.sha256()
        for part in decoder.chunks(packed):
            total.update(part.encode())
        return total.hexdigest()

    def run(batches):
        for rows, packed, decoder in _each_text(batches, path, True):
            yield pd.DataFrame(
                [(len(p) // 4, hashlib.sha256(p).hexdigest(), text_sum(decoder, p))
                 for p in packed], columns=["n_tokens", "ids_sha256", "decoded_sha256"],
                index=rows.index).assign(doc_id=rows["doc_id"])[
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]]
    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def vocabulary_path(name: str = VOCABULARY, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoding_report(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document."""
    return encoding_digests(read_corpus(spark, root, "documents"), vocabulary_path())
