"""Personal data in texts: fixed patterns, and a conditional random field that adds to them.

The patterns find well-formed addresses and numbers. A linear-chain model over
word shapes learns from a small table of labelled passages what such data and
its surroundings look like, and finds spans that the patterns miss, such as
telephone numbers without a plus sign. Decoding is exact Viterbi over many
short chains at once.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.corpus import read_corpus, text_blocks
from sightline.session import ship_package

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)                     # label of ordinary words
TRAINING_DOCS = 1000                  # at most so many documents give labelled passages
CONTEXT = 12                          # words on each side of a labelled span
SHAPES = 1 << 12                      # hashed word shapes
CACHED_WORDS = 500_000

AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is tried from its first digit only; a later start can't match where the first fails.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def valid(kind: str, text: str) -> bool:
    """Whether a found text can be what its kind says."""
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255
                                       for p in parts)
    if kind == "card":
        number = digits(text)
        return 13 <= len(number) <= 19 and passes_luhn(number)
    if kind == "phone":
        return 9 <= len(digits(text)) <= 15
    return "@" in text


def email_spans(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right, found from their @ so that long words cost no extra time."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        found = AT_DOMAIN.match(text, at) if start < at else None
        if found:
            spans.append((start, found.end()))
            free = found.end()
        at = text.find("@", max(at + 1, free))
    return spans


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of all pattern matches, by kind and place."""
    spans = [(0, *s) for s in email_spans(text)]
    for k, pattern in enumerate((IP, CARD, PHONE), 1):
        spans += [(k, *m.span()) for m in pattern.finditer(text) if valid(KINDS[k], m[0])]
    return spans


class ShapeIds(dict):
    """Hashed shape of a word: letters, digits and signs, with runs shortened. Memory is bounded."""

    def __missing__(self, word: str) -> int:
        if word != "a" and word.rstrip(".,;:!?").isalpha():
            number = self["a"]
        else:
            number = self.hashed(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= 200:
            self[word] = number
        return number

    @staticmethod
    def hashed(word: str) -> int:
        shape = re.sub(r"[^\W\d_]+", "a", word[:200])
        shape = re.sub(r"[0-9]+", lambda m: f"{min(len(m[0]), 13)}#", shape).rstrip(".,;:!?")
        return int.from_bytes(hashlib.blake2b(shape.encode(), digest_size=4).digest()) % SHAPES


def words_of(text: str) -> list[str]:
    """Words separated by single white-space characters; their places follow from their lengths."""
    return re.sub(r"[\t-\r]", " ", text).split(" ")


def labelled_passages(text: str) -> list[tuple[list[str], list[int]]]:
    """Words and labels around each pattern match of a text."""
    words = words_of(text)
    start = np.cumsum([0] + [len(w) + 1 for w in words])
    labels = np.full(len(words), NONE)
    spans = pattern_spans(text)
    for kind, a, b in spans:
        first, last = np.searchsorted(start, [a, b - 1], "right") - 1
        labels[first:last + 1] = kind
    out = []
    for _, a, b in spans:
        first, last = np.searchsorted(start, [a, b - 1], "right") - 1
        part = slice(max(0, first - CONTEXT), last + 1 + CONTEXT)
        out.append((words[part], labels[part].tolist()))
    return out


def training_table(docs: DataFrame, limit: int = TRAINING_DOCS) -> DataFrame:
    """(words, labels) of passages from at most ``limit`` documents, chosen by hash order."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            rows = [p for t in batch["text"] for p in labelled_passages(t)[:20]]
            yield pd.DataFrame(rows, columns=["words", "labels"])
    likely = docs.filter(F.col("text").rlike(r"@|\+[0-9]|[0-9]\.[0-9]|[0-9]{4}"))
    chosen = likely.select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return chosen.select("text").mapInPandas(run, "words array<string>, labels array<int>")


class ShapeModel:
    """Linear-chain conditional random field over the shapes of a word and its two neighbours."""

    def __init__(self) -> None:
        self.weights = np.zeros((3, SHAPES, NONE + 1))       # previous, own and next shape
        self.bias = np.zeros(NONE + 1)
        self.moves = np.zeros((NONE + 1, NONE + 1))

    def scores(self, before: np.ndarray, own: np.ndarray, after: np.ndarray) -> np.ndarray:
        w = self.weights
        return w[0][before] + w[1][own] + w[2][after] + self.bias

    def fit(self, passages: list[tuple[list[str], list[int]]], rounds: int = 100,
            rate: float = 1.0) -> ShapeModel:
        """Maximise the likelihood of the labels by gradient steps over all passages (Adagrad)."""
        ids = ShapeIds()
        longest = max(len(w) for w, _ in passages)
        shape = np.full((len(passages), longest + 2), ids[""])
        label = np.full((len(passages), longest), NONE)
        for row, (words, labels) in enumerate(passages):
            shape[row, 1:len(words) + 1] = [ids[w] for w in words]
            label[row, :len(labels)] = labels
        around = (shape[:, :-2], shape[:, 1:-1], shape[:, 2:])
        truth = np.eye(NONE + 1)[label]
        true_moves = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
        seen = [np.full_like(x, 1e-6) for x in (self.weights, self.bias, self.moves)]
        for _ in range(rounds):
            share, moves = self._marginals(self.scores(*around))
            missing = (truth - share) / len(passages)
            steps = [np.zeros_like(self.weights), missing.sum((0, 1)),
                     (true_moves - moves) / len(passages)]
            for k, ids_at in enumerate(around):
                np.add.at(steps[0][k], ids_at, missing)
            for value, step, total in zip((self.weights, self.bias, self.moves), steps, seen):
                step -= 1e-4 * value
                total += step ** 2
                value += rate * step / np.sqrt(total)
        return self

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities at each place and expected moves, by forward and backward sums."""
        n, length, k = scores.shape
        local = np.exp(scores - scores.max(2, keepdims=True))
        move = np.exp(self.moves)
        ahead, back = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            x = ahead[:, t - 1] @ move * local[:, t]
            ahead[:, t] = x / x.sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            x = (back[:, t + 1] * local[:, t + 1]) @ move.T
            back[:, t] = x / x.sum(1, keepdims=True)
        share = ahead * back
        share /= share.sum(2, keepdims=True)
        pair = ahead[:, :-1, :, None] * move * (back * local)[:, 1:, None, :]
        return share, (pair / pair.sum((2, 3), keepdims=True)).sum((0, 1))

    def ready(self) -> ShapeModel:
        """Find the shapes that are surely ordinary words between others of their kind.

        Such a word leads by more than any labels around it could make up for.
        """
        lead = lambda w: w[..., NONE:] - w[..., :NONE]
        gain = self.moves - self.moves[:, NONE:]
        swing = gain.max(0)[:NONE] + (self.moves - self.moves[NONE]).max(1)[:NONE]
        own, before, after = (lead(self.weights[k]) for k in (1, 0, 2))
        self.ordinary = (own + lead(self.bias) > swing).all(1)
        while self.ordinary.any():
            worst = before[self.ordinary].min(0) + after[self.ordinary].min(0)
            sure = self.ordinary & (own + lead(self.bias) + worst > swing).all(1)
            if (sure == self.ordinary).all():
                break
            self.ordinary = sure
        return self

    def labels(self, shape: np.ndarray) -> np.ndarray:
        """Best labels of a long row of words.

        Surely ordinary words cut the row into independent chains; chains of
        like length are decoded together.
        """
        out = np.full(len(shape), NONE)
        quiet = np.concatenate([[True], self.ordinary[shape], [True]])
        loud = np.flatnonzero(~(quiet[:-2] & quiet[1:-1] & quiet[2:]))
        if not len(loud):
            return out
        padded = np.concatenate([shape[:1], shape, shape[-1:]])
        scores = self.scores(padded[loud], padded[loud + 1], padded[loud + 2])
        begin = np.flatnonzero(np.diff(loud, prepend=-2) > 1)
        size = np.diff(np.append(begin, len(loud)))
        for low in 2 ** np.arange(int(size.max()).bit_length()):
            chains = np.flatnonzero((size >= low) & (size < 2 * low))
            for part in np.array_split(chains, len(chains) * int(low) // 200_000 + 1):
                if len(part):
                    self._viterbi(scores, loud, begin[part], size[part], out)
        return out

    def _viterbi(self, scores, loud, begin, size, out) -> None:
        place = begin[:, None] + np.minimum(np.arange(size.max()), size[:, None] - 1)
        inside = np.arange(size.max()) < size[:, None]
        best = scores[place[:, 0]] + self.moves[NONE]
        came = np.tile(np.arange(NONE + 1), (size.max(), len(begin), 1))
        for t in range(1, size.max()):
            paths = best[:, :, None] + self.moves
            on = inside[:, t]
            came[t, on] = paths[on].argmax(1)
            best[on] = paths[on].max(1) + scores[place[on, t]]
        label = (best + self.moves[:, NONE]).argmax(1)
        for t in range(size.max() - 1, -1, -1):
            on = inside[:, t]
            out[loud[place[on, t]]] = label[on]
            label = came[t, np.arange(len(begin)), label]


def trained(passages: DataFrame) -> ShapeModel | None:
    """Model learned from a small table (words, labels); None if it is empty."""
    rows = [(list(r["words"]), list(r["labels"])) for r in passages.collect()]
    return ShapeModel().fit(rows).ready() if rows else None


def added_spans(text: str, words: list[str], labels: np.ndarray,
                known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of equally labelled neighbours that are valid and touch no known span."""
    found = np.flatnonzero(labels != NONE)
    if not len(found):
        return []
    start = np.cumsum([0] + [len(w) + 1 for w in words])
    out = []
    cuts = np.flatnonzero((np.diff(found) > 1) | (np.diff(labels[found]) != 0)) + 1
    for run in np.split(found, cuts):
        kind, a, b = int(labels[run[0]]), int(start[run[0]]), int(start[run[-1] + 1]) - 1
        while a < b and text[a] in " \t\n\r.,;:!?\"'<>[]{}":
            a += 1
        while a < b and text[b - 1] in " \t\n\r.,;:!?\"'<>[]{}":
            b -= 1
        if valid(KINDS[kind], text[a:b]) and all(b <= x or a >= y for _, x, y in known):
            out.append((kind, a, b))
    return out


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def personal_data(docs: DataFrame, model: ShapeModel | None) -> DataFrame:
    """Counts and places of personal data in every text.

    Counts and ``base_sha256`` cover the pattern matches, ``spans`` also what
    the model adds. NULL and empty texts have none. Places are code points,
    the end is exclusive.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        ids = ShapeIds()
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for start, stop in text_blocks(texts):
                rows = []
                split = [words_of(t) for t in texts[start:stop]]
                shape = np.fromiter((ids[w] for ws in split for w in (*ws, "")), np.int64)
                labels = model.labels(shape) if model else np.full(len(shape), NONE)
                at = 0
                for text, words in zip(texts[start:stop], split):
                    base = pattern_spans(text)
                    more = added_spans(text, words, labels[at:at + len(words)], base)
                    at += len(words) + 1
                    rows.append([sum(k == kind for k, _, _ in base) for kind in range(NONE)]
                                + [hashlib.sha256(listed(base).encode()).hexdigest(),
                                   listed(base + more)])
                yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone",
                                                  "base_sha256", "spans"]).assign(
                    doc_id=batch["doc_id"].iloc[start:stop].to_numpy())
    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
             "base_sha256 string, spans string")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, with a model trained on passages of the same corpus."""
    docs = read_corpus(spark, root, "documents")
    return personal_data(docs, trained(training_table(docs)))
