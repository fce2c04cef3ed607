"""Toxicity by compression distance.

Two zstandard dictionaries are fitted on labelled text: one of ordinary
wording, and one that adds the wording of toxic texts to it. Each word of a
document is a window, compressed against both. A toxic word is already in the
toxic dictionary and shrinks to a reference there, while ordinary words
compress alike against both. A window's distance is the share saved of the
bytes that a reference to the whole window would save, so short and long words
count alike. A document has that of its most telling window, and a threshold
calibrated on labelled rows that the dictionaries had not seen turns it into a
score.

Windows are encoded in UTF-16, so that even short words are long enough for
the compressor to refer back to.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.samples import held, labelled_texts

ORDINARY_WORDS = 300  # the commonest words of ordinary text, in both dictionaries
CACHED_WINDOWS = 200_000
REJECT_AT = 0.3
_WINDOW = re.compile(r"\w{1,32}")
_STEEPNESS = 12.0


class ToxicityModel(NamedTuple):
    """Contents of the two dictionaries and the distance that scores REJECT_AT."""

    ordinary: tuple[str, ...]
    toxic: tuple[str, ...]
    threshold: float


def _windows(text: str) -> list[str]:
    return _WINDOW.findall(text.lower())


def _toxic_words(toxic: list[str], ordinary: list[str]) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """The commonest ordinary words, and the words particular to toxic texts, rarest first.

    A word has to occur in so many toxic texts, and hardly in ordinary ones,
    that chance would not bring about a single such word in the whole
    vocabulary. It also has to stand between as many different neighbours, so
    the wording of one much-copied text does not count. Neighbours are gathered
    for the few words alone that pass by their number of texts.
    """
    common = Counter(word for text in ordinary for word in set(_windows(text)))
    texts = Counter(word for text in toxic for word in set(_windows(text)))
    share = len(toxic) / max(1, len(toxic) + len(ordinary))
    spread = Counter(texts[word] + common[word] for word in texts)
    least = next(n for n in range(3, 10_000) if share**n * sum(k for total, k in spread.items() if total >= n) < 0.5)
    rare = 0.02 * len(ordinary) / max(1, len(toxic))
    places = {word: set() for word, n in texts.items() if n >= least and common[word] <= rare * n}
    for text in toxic:
        words = ["", *_windows(text), ""]
        for before, word, after in zip(words, words[1:], words[2:], strict=False):
            if word in places:
                places[word].add((before, after))
    support = {word: min(texts[word], len(around)) for word, around in places.items()}
    found = sorted((n, word) for word, n in support.items() if n >= least and common[word] <= rare * n)
    base = sorted(common, key=lambda word: (common[word], word))[-ORDINARY_WORDS:]
    return tuple(base), tuple(word for _, word in found)


def _distance(ordinary: tuple[str, ...], toxic: tuple[str, ...]):
    """A function from text to distance; it keeps the distances of windows that it has seen."""

    def compressor(words: tuple[str, ...]) -> zstandard.ZstdCompressor:
        level = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=14, chain_log=14, search_log=5, min_match=6, target_length=32,
            strategy=zstandard.STRATEGY_LAZY2, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_checksum=0, write_content_size=0, write_dict_id=0,
        )
        content = ("  " + "  ".join(words) + "  ").encode("utf-16-le", "surrogatepass")
        words_seen = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words_seen.precompute_compress(compression_params=level)
        return zstandard.ZstdCompressor(dict_data=words_seen, compression_params=level)

    def window(word: str) -> bytes:
        return f" {word} ".encode("utf-16-le", "surrogatepass")

    plain, hostile = compressor(ordinary), compressor(ordinary + toxic)
    least = min((len(hostile.compress(window(word))) for word in toxic), default=0)
    seen: dict[str, float] = {}

    def distance(text: str) -> float:
        most = 0.0
        for word in set(_windows(text)):
            saved = seen.get(word)
            if saved is None:
                length = len(plain.compress(window(word)))
                saved = (length - len(hostile.compress(window(word)))) / max(1, length - least)
                if len(seen) >= CACHED_WINDOWS:
                    seen.clear()
                seen[word] = saved
            most = max(most, saved)
        return most

    return distance


def _calibrate(scored: list[tuple[float, bool]]) -> float:
    """The distance that splits toxic from ordinary texts with the best F1, halfway to the next lower distance."""
    positives = sum(toxic for _, toxic in scored)
    levels = sorted({value for value, _ in scored}, reverse=True)
    counts = Counter(scored)
    best, threshold, hits, taken = -1.0, 1.0, 0, 0
    for level, below in zip(levels, [*levels[1:], 0.0], strict=True):
        hits += counts[(level, True)]
        taken += counts[(level, True)] + counts[(level, False)]
        f1 = 2 * hits / (taken + positives)
        if level > 0 and f1 > best:
            best, threshold = f1, (level + below) / 2
    return threshold


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 2500, max_chars: int = 20_000) -> ToxicityModel:
    """Fit the dictionaries and the threshold on labelled rows.

    `docs` has doc_id and text; `labels` has doc_id and label (1 toxic, 0 not).
    At most `per_label` texts of each label, of at most `max_chars` characters,
    are learned from. Without toxic or without ordinary texts the model finds
    nothing toxic.
    """
    texts = labelled_texts(docs, labels, per_label, max_chars)
    toxic, ordinary = texts.get(1, []), texts.get(0, [])
    if not toxic or not ordinary:
        return ToxicityModel((), (), 1.0)
    scored = []
    for half in (0, 1):
        words = _toxic_words(toxic[half::2], ordinary[half::2])
        measure = _distance(*words)
        scored += [(measure(text), True) for text in toxic[1 - half::2]]
        scored += [(measure(text), False) for text in ordinary[1 - half::2]]
    return ToxicityModel(*_toxic_words(toxic, ordinary), _calibrate(scored))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Column: how likely the text is toxic, from 0 to 1; REJECT_AT is the calibrated threshold.

    The whole text is read. Null and empty texts, and texts without a word,
    have distance 0 and so the lowest score.
    """
    offset = math.log(REJECT_AT / (1 - REJECT_AT))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        distance = held(_distance, model.ordinary, model.toxic)
        return pd.Series([
            1 / (1 + math.exp(-offset - _STEEPNESS * (distance(x or "") - model.threshold))) for x in texts
        ], dtype="float64")

    return score(text)
