"""Stretches of text that repeat themselves, such as a phrase written ten times over.

A run is a stretch of consecutive words with smallest period q: words q apart are
identical, and no neighbouring word could extend it. It counts from ``LEAST_WORDS``
words and ``LEAST_REPEATS`` periods on.

A text is read word by word. An earlier occurrence of a word, ``lag`` words ago,
lengthens the match on the diagonal of that lag; a diagonal that ends after enough
matches is a run and is emitted at once. To stay sparse when a word occurs thousands
of times, an occurrence counts only together with the words before it: for lags
up to w, the nearest earlier occurrence of the last w words (w = 1, 2, 4, ...). Within
a run of period q <= w that occurrence is exactly q words back, so each word has at
most one live lag per w, and no run is missed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from sightline.llm.corpus import text_blocks
from sightline.session import ship_package

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAST_WORDS = 6
LEAST_REPEATS = 4


class Run(NamedTuple):
    start: int
    length: int
    period: int


def codes_of(values: np.ndarray, least: int = 2) -> np.ndarray:
    """A number for each distinct value, -1 for values that occur less than ``least`` times."""
    _, codes, times = np.unique(values, return_inverse=True, return_counts=True)
    return np.where(times[codes] >= least, codes, -1)


def live_lags(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, lag, w) for words whose last w words occurred lag words earlier, w/2 < lag <= w.

    Words are numbered over all ``texts``; the same word in two texts counts as two.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    flat = pd.factorize(np.array([w for t in texts for w in t], object))[0].astype(np.int64)
    total, found, w = len(flat), [], 1
    codes = codes_of(np.repeat(np.arange(len(texts)), sizes) * (total + 1) + flat)
    at = np.flatnonzero(codes >= 0)        # ends of stretches of w words that occur again
    while len(at) and LEAST_REPEATS * (w // 2 + 1) <= sizes.max():
        order = at[np.argsort(codes[at], kind="stable")]
        again = codes[order[1:]] == codes[order[:-1]]
        word, lag = order[1:][again], (order[1:] - order[:-1])[again]
        live = (lag <= w) & (2 * lag > w)
        found.append((word[live], lag[live], np.full(live.sum(), w)))
        both = at[(at >= w)]
        both = both[codes[both - w] >= 0]
        longer = np.full(total, -1, np.int64)
        longer[both] = codes_of(codes[both - w] * (total + 1) + codes[both])
        codes, at, w = longer, np.flatnonzero(longer >= 0), 2 * w
    if not found:
        return (np.empty(0, np.int64),) * 3
    columns = [np.concatenate(c) for c in zip(*found)]
    order = np.argsort(columns[0], kind="stable")
    return tuple(c[order] for c in columns)


def runs_in(words: np.ndarray, lags: np.ndarray, widths: np.ndarray) -> Iterator[Run]:
    """Follow the diagonals word by word and yield each run as soon as its diagonal has ended."""
    active: dict[int, tuple[int, int]] = {}      # lag: last word, number of matching words so far

    def ended(lag: int) -> Iterator[Run]:
        last, matches = active.pop(lag)
        length = matches + lag
        if length >= max(LEAST_WORDS, LEAST_REPEATS * lag):
            yield Run(last - length + 1, length, lag)
    before = -1
    for word, lag, width in zip(words.tolist(), lags.tolist(), widths.tolist()):
        if word > before:
            for old in [k for k, (last, _) in active.items() if last < word - 1]:
                yield from ended(old)
            before = word
        active[lag] = word, (active[lag][1] + 1 if lag in active else width)
    for old in list(active):
        yield from ended(old)


def repeated_runs(texts: list[list[str]]) -> list[list[Run]]:
    """All runs of each list of words, by start and then period."""
    starts = np.cumsum([0] + [len(t) for t in texts])
    found: list[list[Run]] = [[] for _ in texts]
    for run in runs_in(*live_lags(texts)):
        text = int(np.searchsorted(starts, run.start, "right")) - 1
        found[text].append(run._replace(start=run.start - int(starts[text])))
    return [sorted(runs, key=lambda r: (r.start, r.period)) for runs in found]


def collapsed(words: list[str], runs: list[Run]) -> list[str]:
    """``words`` with only the first period of every run."""
    gone = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        gone[run.start + run.period] += 1
        gone[run.start + run.length] -= 1
    return [w for w, g in zip(words, np.cumsum(gone).tolist()) if not g] if runs else words


def strongest(runs: list[Run]) -> Run | None:
    """The run with most periods; of equals the first, then the one with the smaller period."""
    best = None
    for run in runs:
        if best is None or run.length * best.period > best.length * run.period:
            best = run
    return best


def _texts_with_runs(batches):
    """Per block of documents: their rows, words and runs."""
    for batch in batches:
        texts = batch["text"].fillna("").tolist()
        for start, stop in text_blocks(texts):
            words = [WORD.findall(t) for t in texts[start:stop]]
            yield batch.iloc[start:stop], words, repeated_runs(words)


def without_repetition(docs: DataFrame) -> DataFrame:
    """(doc_id, text, runs): each text with only the first period of every run.

    Texts without a run keep their white space, others get single blanks. NULL
    texts stay NULL and have no runs; repeated rows are each treated alike.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        for rows, words, runs in _texts_with_runs(batches):
            yield pd.DataFrame({
                "doc_id": rows["doc_id"],
                "text": [" ".join(collapsed(w, r)) if r else t
                         for t, w, r in zip(rows["text"], words, runs)],
                "runs": [[x._asdict() for x in r] for r in runs]})
    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, text string, runs array<struct<start:long,length:long,period:long>>")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its strongest run, and digests of runs and shortened text."""
    ship_package(docs.sparkSession)

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches):
        for rows, words, runs in _texts_with_runs(batches):
            best = [strongest(r) for r in runs]
            out = pd.DataFrame([b or (None,) * 3 for b in best], columns=list(Run._fields),
                               dtype="Int64", index=rows.index)
            yield out.assign(
                doc_id=rows["doc_id"], n_runs=[len(r) for r in runs],
                exponent_milli=1000 * out["length"] // out["period"],
                runs_sha256=[digest("".join(f"{r.start},{r.length},{r.period}\n" for r in x)) for x in runs],
                collapsed_sha256=[digest(" ".join(collapsed(*x))) for x in zip(words, runs)])[
                    ["doc_id", "n_runs", *Run._fields, "exponent_milli", "runs_sha256", "collapsed_sha256"]]
    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_runs long, start long, length long, period long, "
             "exponent_milli long, runs_sha256 string, collapsed_sha256 string")
