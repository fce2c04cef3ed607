"""Language identification by cross-parsing entropy.

For each language a suffix automaton is built over labelled text. A document
is cut greedily into the longest phrases that occur in that text: the walk
through the automaton goes on while the phrase still matches, and starts again
where it ends. Text of the same language needs few long phrases, foreign text
many short ones. The language that needs the fewest phrases per character wins.

The automata are unrolled into one table of (state, letter) -> next state with
a bit that marks the end of a phrase, so NumPy walks thousands of passages
through all languages at once, one letter a step. The table has a column for
each of the commonest letters. Every other learned letter is spelled as a mark
and a few of those, so scripts with thousands of letters are told apart too.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.samples import held, labelled_texts

UNKNOWN = "und"
FOREIGN = 0.5  # phrases per letter of a text in an unknown language, where there are too few texts to measure it
LETTERS = 61  # commonest letters of the learned text, which have a code each
PASSAGE = 512  # letters walked as one passage; each passage starts a new phrase
BLOCK = 1_000_000  # characters handled at once
_SPACE, _OTHER, _SPELLED, _FIRST = 0, 1, 2, 3
_LETTER = re.compile(r"[^\W\d_]")


class LanguageModel(NamedTuple):
    """Learned text by language, the most frequent language first.

    A text with `limit` or more phrases per letter is in none of the languages.
    """

    languages: tuple[str, ...]
    texts: tuple[str, ...]
    limit: float = FOREIGN


def learn_languages(docs: DataFrame, labels: DataFrame, per_language: int = 200, max_chars: int = 4_000,
                    total_chars: int = 160_000) -> LanguageModel:
    """Collect the text that the automata are built over.

    `docs` has doc_id and text; `labels` has doc_id and label (the language).
    At most `per_language` texts of up to `max_chars` characters are taken of
    each language, and `total_chars` characters over all languages, shared
    equally. Ties between languages go to the one with more labelled text.
    The limit for texts in other languages is measured on the same texts.
    """
    found = labelled_texts(docs, labels, per_language, max_chars)
    share = min(60_000, total_chars // max(1, len(found)))
    joined = {language: " ".join(texts)[:share] for language, texts in found.items()}
    order = sorted(joined, key=lambda language: (-len(joined[language]), language))
    return LanguageModel(tuple(order), tuple(joined[language] for language in order), _foreign_limit(found, share))


def _automaton(codes: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of a sequence; state 0 is the start."""
    edges, link, length, last = [{}], [-1], [0], 0
    for code in codes.tolist():
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in edges[at]:
            edges[at][code] = new
            at = link[at]
        if at >= 0:
            target = edges[at][code]
            if length[target] != length[at] + 1:
                twin = len(edges)
                edges.append(dict(edges[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = twin
                while at >= 0 and edges[at].get(code) == target:
                    edges[at][code] = twin
                    at = link[at]
                target = twin
            link[new] = target
        last = new
    return edges


class CrossParser:
    """Counts, for every text and language, the phrases that the text is cut into."""

    def __init__(self, model: LanguageModel):
        counts = Counter(c for text in model.texts for c in text.lower() if _LETTER.match(c))
        ranks = {c: k for k, (c, _) in enumerate(counts.most_common())}
        self.width = LETTERS + _FIRST
        self.digits = 1
        while LETTERS ** self.digits < len(ranks) - LETTERS:
            self.digits += 1
        every = map(chr, range(0x110000))
        # The rank of a letter among the learned ones, -1 for letters that no language has, -2 for all else.
        self.ranks = np.fromiter((ranks.get(c.lower()[:1], -1) if c.isalpha() else -2 for c in every), np.int32, 0x110000)
        self.classes = np.select(
            [self.ranks == -2, self.ranks == -1, self.ranks >= LETTERS], [_SPACE, _OTHER, _SPELLED], self.ranks + _FIRST).astype(np.uint8)
        sequences = [self.encode([text])[0] for text in model.texts]
        # An automaton has at most two states a letter. Rows beyond those in use are never touched and take no memory.
        table = np.empty((sum(2 * len(codes) + 2 for codes in sequences), self.width), np.int32)
        self.roots, offset = [], 0
        for codes in sequences:
            edges = _automaton(codes)
            edges.append({})  # after a letter that the language lacks, which is a phrase by itself
            start = np.full(self.width, (offset + len(edges) - 1) * self.width * 2 + 1, np.int32)
            for code, target in edges[0].items():
                start[code] = (offset + target) * self.width * 2 + 1
            table[offset:offset + len(edges)] = start
            for state, out in enumerate(edges, offset):
                for code, target in out.items():
                    table[state, code] = (offset + target) * self.width * 2
            self.roots.append(offset * self.width)
            offset += len(edges)
        self.table = table[:offset].reshape(-1)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letter codes of all texts in a row with single spaces between words, and where each text starts and ends."""
        joined = "".join(f" {text} " for text in texts)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.classes[points]
        ends = np.cumsum([0, *(len(text) + 2 for text in texts)])
        length = np.ones(len(codes), np.int8)
        length[1:] = (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)
        spelled = np.flatnonzero(codes == _SPELLED)
        length[spelled] += self.digits
        places = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
        codes = np.repeat(codes, length)
        rest = self.ranks[points[spelled]] - LETTERS
        for digit in range(1, self.digits + 1):
            codes[places[spelled] + digit] = rest % LETTERS + _FIRST
            rest //= LETTERS
        return codes, places[ends]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases by text and language, and the letters and spaces of each text."""
        codes, ends = self.encode(texts)
        sizes = np.diff(ends)
        passages = -(-sizes // PASSAGE)
        owner = np.repeat(np.arange(len(texts)), passages)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(passages) - passages, passages)
        start = ends[owner] + number * PASSAGE
        length = np.minimum(PASSAGE, ends[owner + 1] - start)
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        active = np.searchsorted(-length, -np.arange(1, PASSAGE + 1), side="right")
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(start), axis=1)
        found = np.ones(state.shape, np.int32)
        for step, n in enumerate(active):
            if not n:
                break
            move = self.table.take(state[:, :n] + codes[start[:n] + step])
            found[:, :n] += move & 1
            state[:, :n] = move >> 1
        total = np.zeros((len(self.roots), len(texts)), np.int64)
        for language, row in enumerate(found):
            total[language] = np.bincount(owner[order], row, len(texts))
        return total.T, sizes


def _foreign_limit(found: dict[str, list[str]], chars: int) -> float:
    """Phrases per letter between those of texts in a learned language and of texts whose language was left out.

    Every fifth text is kept from learning and parsed by each language. What
    the other languages need at least is the rate had its own not been learned.
    The limit lies a third of the way up, as an unknown language may be closer
    to a learned one than those are to each other.
    """
    tried = {language: texts[::5] for language, texts in found.items()}
    rates = {}
    for language, texts in found.items():
        rest = " ".join(text for k, text in enumerate(texts) if k % 5)[:chars]
        if _LETTER.search(rest):
            parser = CrossParser(LanguageModel((language,), (rest,)))
            for other, sample in tried.items():
                counts, sizes = parser.phrases(sample)
                rates[language, other] = counts[:, 0] / sizes
    learned = sorted({language for language, _ in rates})
    if len(learned) < 2:
        return FOREIGN
    own = max(np.quantile(rates[language, language], 0.99) for language in learned)
    foreign = min(np.quantile(np.min([rates[other, language] for other in learned if other != language], axis=0), 0.01)
                  for language in learned)
    return float(max(own, own + (foreign - own) / 3))


def _blocks(texts: list[str]):
    """Runs of texts of at most BLOCK characters, or of a single longer text."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > BLOCK:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def language(text: Column, model: LanguageModel) -> Column:
    """Column struct<lang, score, phrases>: the text's language, read from the whole text.

    `score` is 0 to 1, the share of phrases that the winner saves against the
    runner-up (1 with a single language). `phrases` is the winner's number of
    phrases per letter. Null texts, texts without a letter, and any text where
    the model learned no language, are `und` with score 0 and null phrases.
    """

    @F.pandas_udf("lang string, score double, phrases double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        names, scores, rates = [], [], []
        parser = held(CrossParser, model)
        for run in _blocks([x or "" for x in texts]):
            if not model.languages:
                counts, sizes = np.zeros((len(run), 1)), np.ones(len(run))
            else:
                counts, sizes = parser.phrases(run)
            best = counts.argmin(axis=1)
            fewest = counts[np.arange(len(run)), best]
            others = np.partition(counts, 1, axis=1)[:, 1] if counts.shape[1] > 1 else np.full(len(run), np.inf)
            for text, winner, least, second, size in zip(run, best, fewest, others, sizes, strict=True):
                known = bool(model.languages) and _LETTER.search(text) is not None
                names.append(model.languages[winner] if known else UNKNOWN)
                scores.append(float(1 - least / second) if known else 0.0)
                rates.append(float(least / size) if known else None)
        return pd.DataFrame({"lang": names, "score": scores, "phrases": pd.Series(rates, dtype="float64")})

    return identify(text)
