"""Language identification by cross-parsing against text of each language.

A suffix automaton of a language's sample text gives, from any point of a new
text, the longest piece that also occurs in the sample.  Cutting a text into
such longest pieces takes few pieces in its own language and many in another.
The number of pieces, weighed by the bits it takes to point into the sample,
estimates the cross entropy of the text; the lowest wins.

Texts are parsed whole, blanks included, so a piece may span words.  For speed a
text is parsed in long stretches side by side, and only their ends cut a piece.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"

# The sample of one language: at most this many passages of at most this many characters.
SAMPLE_PASSAGES = 48
PASSAGE_CHARS = 1000

# Bytes of a stretch, and bytes of text parsed at once.
STRETCH_BYTES = 1024
PART_BYTES = 1 << 21


def sample_text(labelled: DataFrame, text_col: str, lang_col: str, passages: int = SAMPLE_PASSAGES,
                passage_chars: int = PASSAGE_CHARS) -> dict[str, str]:
    """At most ``passages`` passages of ``passage_chars`` characters per language, most frequent language first.

    One passage is drawn from every labelled text by hash, and the passages
    that come first in hash order are kept, so all texts have the same chance
    and reruns agree.  Texts and languages that are null are ignored.
    """
    text, lang = F.col(f"`{text_col}`"), F.col(f"`{lang_col}`").cast("string")
    rank = F.xxhash64(text)
    start = F.pmod(rank, F.greatest(F.length(text) - passage_chars, F.lit(0)) + 1).cast("int") + 1
    drawn = (labelled.where(text.isNotNull() & lang.isNotNull())
                .select(lang.alias("lang"), rank.alias("rank"),
                        F.pmod(F.xxhash64(rank), F.lit(passages)).alias("place"),
                        F.substring(text, start, F.lit(passage_chars)).alias("passage")))
    kept = (drawn.groupBy("lang", "place")
            .agg(F.min_by("passage", "rank").alias("passage"), F.count(F.lit(1)).alias("texts")))
    rows = (kept.groupBy("lang").agg(F.sum("texts").alias("texts"),
                                     F.concat_ws(" ", F.sort_array(F.collect_list("passage"))).alias("sample"))
            .orderBy(F.desc("texts"), "lang").collect())
    samples = {r["lang"]: plain(r["sample"]) for r in rows}
    return {lang: sample for lang, sample in samples.items() if sample}


class SuffixAutomaton:
    """Accepts every substring of a sample, as a table of steps over UTF-8 bytes."""

    def __init__(self, sample: bytes):
        steps: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for byte in sample:
            state = len(steps)
            steps.append({})
            link.append(0)
            length.append(length[last] + 1)
            back = last
            while back >= 0 and byte not in steps[back]:
                steps[back][byte] = state
                back = link[back]
            if back >= 0:
                target = steps[back][byte]
                if length[target] != length[back] + 1:
                    twin = len(steps)
                    steps.append(steps[target].copy())
                    link.append(link[target])
                    length.append(length[back] + 1)
                    link[target] = twin
                    while back >= 0 and steps[back].get(byte) == target:
                        steps[back][byte] = twin
                        back = link[back]
                    target = twin
                link[state] = target
            last = state
        self._tabulate(steps, sorted(set(sample)))

    def _tabulate(self, steps: list[dict[int, int]], alphabet: list[int]) -> None:
        """One number per state and byte: twice the next state, plus 1 if a new piece starts there."""
        self.column = np.full(256, len(alphabet))
        self.column[alphabet] = np.arange(len(alphabet))
        self.width = len(alphabet) + 1
        restart = np.zeros(self.width, dtype=np.int32)
        for byte, state in steps[0].items():
            restart[self.column[byte]] = state
        table = np.tile(restart * 2 + 1, (len(steps), 1))
        rows = np.repeat(np.arange(len(steps)), [len(s) for s in steps])
        bytes_ = np.fromiter((b for s in steps for b in s), dtype=np.int64, count=len(rows))
        states = np.fromiter((t for s in steps for t in s.values()), dtype=np.int32, count=len(rows))
        table[rows, self.column[bytes_]] = states * 2 + (rows == 0)
        self.table = table.ravel()

    def pieces(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Longest matches that cover each row of bytes, all rows advancing together."""
        state = np.zeros(len(rows), dtype=np.int64)
        count = np.zeros(len(rows), dtype=np.int64)
        columns = np.ascontiguousarray(self.column[rows].T)
        for at, column in enumerate(columns):
            step = self.table[state * self.width + column]
            count += (step & 1) * (at < lengths)
            state = step >> 1
        return count


def plain(text: str | None) -> str:
    """The text in lower case with single blanks; empty if it has no letter."""
    if not text or not any(found[0].isalpha() for found in LETTER.finditer(text)):
        return ""
    return " ".join(text.lower().split())


class Languages:
    """A suffix automaton for the sample of each language."""

    def __init__(self, samples: tuple[str, ...]):
        encoded = [f" {s} ".encode() for s in samples]
        self.models = [(SuffixAutomaton(s), math.log2(len(s))) for s in encoded]

    def costs(self, texts: list[str | None]) -> np.ndarray:
        """Bits that each text's pieces take under every language; zeros for a text without letters."""
        encoded = [f" {found} ".encode() if found else b"" for found in map(plain, texts)]
        stretches = [-(-len(e) // STRETCH_BYTES) for e in encoded]
        grid = np.frombuffer(b"".join(e.ljust(n * STRETCH_BYTES, b" ") for e, n in zip(encoded, stretches)), np.uint8)
        grid = grid.reshape(-1, STRETCH_BYTES)
        owners = np.repeat(np.arange(len(texts)), stretches)
        place = np.arange(len(grid)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        lengths = np.minimum(np.array([len(e) for e in encoded], dtype=np.int64)[owners] - place * STRETCH_BYTES, STRETCH_BYTES)
        columns = [np.bincount(owners, model.pieces(grid, lengths) * bits, len(texts)) for model, bits in self.models]
        return np.stack(columns, axis=1) if columns else np.empty((len(texts), 0))


def text_parts(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``PART_BYTES`` characters."""
    part = np.cumsum([len(t or "") for t in texts]) // PART_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return (texts[a:b] for a, b in zip(edges[:-1], edges[1:]))


def predict_language(docs: DataFrame, samples: dict[str, str], id_col: str, text_col: str,
                     *more_cols: str) -> DataFrame:
    """Each row's id, ``more_cols``, ``lang_pred`` and ``score``, from its whole text.

    ``score`` is the share of the second-best language in the cost of the two
    best: 0.5 for a tie, towards 1 the clearer the choice, 0 for no choice.  A
    text that is null or has no letter gets ``und`` and 0, as does every text
    if there are no samples.  Ties go to the language with more sample texts.
    """
    languages = np.array([*samples, UNKNOWN], dtype=object)
    shipped = docs.sparkSession.sparkContext.broadcast(tuple(samples.values()))
    kept = [id_col, *more_cols]

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = Languages(shipped.value)
        for batch in batches:
            totals = [models.costs(part) for part in text_parts(batch["text"].tolist())]
            yield batch[kept].assign(**choice(np.concatenate(totals), languages))

    source = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text_col}`").alias("text"))
    schema = source.drop("text").schema
    return source.mapInPandas(predict, schema.add("lang_pred", "string").add("score", "double"))


def choice(totals: np.ndarray, languages: np.ndarray) -> dict[str, np.ndarray]:
    """The cheapest language and its lead, from rows of costs (all 0: no letters)."""
    known = totals.any(axis=1) if totals.shape[1] else np.zeros(len(totals), dtype=bool)
    best = np.where(known, totals.argmin(axis=1) if totals.shape[1] else 0, len(languages) - 1)
    ordered = np.sort(totals, axis=1)
    second = ordered[:, 1] if totals.shape[1] > 1 else np.ones(len(totals))
    first = ordered[:, 0] if totals.shape[1] > 1 else np.zeros(len(totals))
    score = np.where(known, second / np.where(known, first + second, 1), 0.0)
    return {"lang_pred": languages[best], "score": score}
