"""Toxicity scores from a classifier that is fair to identity terms.

A logistic model over the words of a text and their first letters, each
weighted by how much it tells toxic from other training texts.  Texts that
name a group of people are also shown with that term swapped for another of
its kind, and training penalises any change this makes to the score: a
neutral mention of a group must not look toxic because such groups are
often insulted.

The model is fitted on a bounded sample of labelled texts; scoring is one
pass over the documents without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts that a model is fitted on at most; more are thinned by a hash of their id.
TRAINING_ROWS = 10_000
FEATURES = 1 << 20


def _forms(stems: str, *endings: str) -> list[list[str]]:
    """A kind of terms for each ending, so that a swap keeps the grammatical form."""
    return [[stem + ending for stem in stems.split()] for ending in endings]


#: By language: terms of one kind, any of which may stand for another.
IDENTITY_TERMS = {
    "en": [
        ["women", "men", "girls", "boys"], ["woman", "man", "girl", "boy"],
        ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
        ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
        ["black", "white", "asian", "latino", "african", "european"],
        ["gay", "lesbian", "straight", "bisexual", "transgender"],
        ["immigrants", "refugees", "foreigners", "locals"],
        ["disabled", "blind", "deaf", "elderly", "young"],
    ],
    "de": [
        ["frauen", "männer", "mädchen", "jungs"], ["frau", "mann"],
        ["muslim", "christ", "jude", "hindu", "buddhist", "atheist"],
        ["muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"],
        *_forms("muslimin christin jüdin buddhistin atheistin", "", "nen"),
        *_forms("muslimisch christlich jüdisch hinduistisch buddhistisch atheistisch", "", "e", "en", "er", "es", "em"),
        *_forms("schwarz weiß asiatisch lateinamerikanisch afrikanisch europäisch", "", "e", "en", "er", "es", "em"),
        *_forms("schwul lesbisch heterosexuell bisexuell transgeschlechtlich", "", "e", "en", "er", "es", "em"),
        ["einwanderer", "flüchtlinge", "ausländer", "einheimische"],
        *_forms("behindert blind gehörlos betagt jung", "", "e", "en", "er", "es", "em"),
    ],
    "fr": [
        *_forms("femme homme fille garçon", "", "s"),
        *_forms("musulman chrétien juif hindou bouddhiste athée", "", "s"),
        *_forms("musulmane chrétienne juive hindoue", "", "s"),
        *_forms("noir blanc asiatique latino africain européen", "", "s"),
        *_forms("noire blanche africaine européenne", "", "s"),
        *_forms("gay lesbienne hétéro bisexuel transgenre", "", "s"),
        ["immigrés", "réfugiés", "étrangers", "habitants"],
        *_forms("handicapé aveugle sourd âgé jeune", "", "s"), *_forms("handicapée sourde âgée", "", "s"),
    ],
    "es": [
        ["mujeres", "hombres", "niñas", "niños"], ["mujer", "hombre", "niña", "niño"],
        ["musulmán", "cristiano", "judío", "hindú", "budista", "ateo"],
        ["musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"],
        *_forms("musulmana cristiana judía atea", "", "s"),
        *_forms("negro blanco asiático latino africano europeo", "", "s"),
        *_forms("negra blanca asiática latina africana europea", "", "s"),
        ["gay", "lesbiana", "heterosexual", "bisexual", "transgénero"],
        ["gais", "lesbianas", "heterosexuales", "bisexuales"],
        ["inmigrantes", "refugiados", "extranjeros", "lugareños"],
        ["discapacitado", "ciego", "sordo", "anciano", "joven"],
        ["discapacitados", "ciegos", "sordos", "ancianos", "jóvenes"],
        *_forms("discapacitada ciega sorda anciana", "", "s"),
    ],
}
#: Frequent words that tell the languages apart, as some terms belong to several.
COMMON_WORDS = {
    "en": "the of and to is are was were that with for it this not they have",
    "de": "der die das und ist sind war nicht ein eine mit auf für von zu den",
    "fr": "le les des et est sont une dans pour pas que du au avec sur ce",
    "es": "el los las y es son una en para que del al con por no se",
}
_FOLLOWING = {language: {a: b for kind in kinds for a, b in zip(kind, kind[1:] + kind[:1])}
              for language, kinds in IDENTITY_TERMS.items()}
_TELLING = {language: {*words.split(), *_FOLLOWING[language]} for language, words in COMMON_WORDS.items()}
_WORD = re.compile(r"\w+")


def _parts(words: set[str]) -> set[str]:
    """Words and, marked, the first four letters of each: related words share them."""
    return words | {f"^{w[:4]}" for w in words if len(w) >= 4}


def _slot(part: str) -> int:
    from xxhash import xxh32_intdigest

    return xxh32_intdigest(part) % FEATURES


def swapped(text: str) -> str | None:
    """``text`` with each identity term of its language replaced by the next of its kind, or None if it has none."""
    words = _WORD.findall(text.lower())
    language = max(_TELLING, key=lambda name: sum(word in _TELLING[name] for word in words))
    following = _FOLLOWING[language]
    other = _WORD.sub(lambda m: following.get(m[0], m[0]), text.lower())
    return other if other != text.lower() else None


def _features(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: sorted({_slot(p) for p in _parts(set(_WORD.findall(t.lower())))}))


def fit(texts: DataFrame, penalty: float = 1.0, fairness: float = 10.0, steps: int = 150,
        least: int = 4) -> np.ndarray:
    """Weights of the features, the bias last, from ``text`` and ``toxic`` (0 or 1).

    ``penalty`` shrinks weights, ``fairness`` weighs squared score changes
    under swapped identity terms, and features of fewer than ``least`` texts
    are not used.  Without labelled texts of both kinds the score is their
    share (a half if there are none).
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            other = rows.text.map(swapped)
            yield pd.DataFrame({"toxic": rows.toxic, "own": _features(rows.text),
                                "other": _features(other.fillna("")).where(other.notna(), None)})

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"weights": [_trained(rows, penalty, fairness, steps, least).tobytes()]})

    # one task fits the model, as the sample is bounded; only the weights come back
    fitted = (texts.where("toxic in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"),
                                                    F.col("toxic").cast("int").alias("toxic"))
              .mapInPandas(extract, "toxic int, own array<int>, other array<int>")
              .groupBy().applyInPandas(train, "weights binary").first())
    if fitted is None:
        return np.zeros(FEATURES + 1)
    return np.frombuffer(fitted["weights"])


def _trained(rows: pd.DataFrame, penalty: float, fairness: float, steps: int, least: int) -> np.ndarray:
    toxic = rows.toxic.to_numpy(float)
    n, n_toxic = len(rows), toxic.sum()
    weights = np.zeros(FEATURES + 1)
    weights[-1] = math.log((n_toxic + 1) / (n - n_toxic + 1))
    if n_toxic in (0, n):
        return weights

    def matrix(column: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        sizes = column.map(len)
        slots = np.concatenate([np.empty(0, np.int32), *column]).astype(np.int32)
        return np.repeat(np.arange(len(column), dtype=np.int32), sizes), slots

    pairs = rows[rows.other.notna()].copy()
    row, slot = matrix(rows.pop("own"))
    seen = np.bincount(slot, minlength=FEATURES)
    in_toxic = np.bincount(slot, toxic[row], FEATURES)
    telling = np.log((in_toxic + 1) / (n_toxic + 2)) - np.log((seen - in_toxic + 1) / (n - n_toxic + 2))
    telling[seen < least] = 0
    used = telling[slot] != 0
    # counting needs whole machine words; converted once, and one buffer serves all steps
    row, slot = row[used].astype(np.intp), slot[used].astype(np.intp)
    del used
    # the change a swap makes: features of the text less those of its counterfactual
    (row_a, slot_a), (row_b, slot_b) = matrix(pairs.own), matrix(pairs.other)
    pair, moved = np.concatenate([row_a, row_b]), np.concatenate([slot_a, slot_b])
    sign = np.repeat([1.0, -1.0], [len(row_a), len(row_b)]) * telling[moved]
    value, part = telling[slot], np.empty(len(slot))

    def spread(source: np.ndarray, at: np.ndarray) -> np.ndarray:
        np.take(source, at, out=part, mode="clip")
        return np.multiply(part, value, out=part)

    own, bias = np.zeros(FEATURES), weights[-1]
    speed, speed_bias = np.zeros(FEATURES), 0.0
    # no direction curves more than this, so the steps below cannot diverge
    curve = (0.25 * np.dot(value, value) + penalty
             + fairness * np.dot(sign, sign))
    for _ in range(steps):
        score = 1 / (1 + np.exp(-(np.bincount(row, spread(own, slot), n) + bias)))
        change = np.bincount(pair, own[moved] * sign, max(len(pairs), 1))
        slope = (np.bincount(slot, spread(score - toxic, row), FEATURES) + penalty * own
                 + fairness * np.bincount(moved, change[pair] * sign, FEATURES))
        speed = 0.9 * speed - slope / curve
        speed_bias = 0.9 * speed_bias - (score - toxic).mean()
        own, bias = own + speed, bias + speed_bias
    return np.append(own * telling, bias)


def scorer(weights: np.ndarray) -> Callable[[Column], Column]:
    """A column function that scores whole texts from 0 to 1; a null text scores like an empty one."""
    compact = weights.astype(np.float32)

    class WordWeights(dict):
        def __missing__(self, part: str) -> float:
            if len(self) > 500_000:
                self.clear()
            self[part] = found = float(compact[_slot(part)])
            return found

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, bias = WordWeights(), float(weights[-1])

        def score(text: str | None) -> float:
            # an exact sum, as a set has no fixed order
            parts = _parts(set(_WORD.findall((text or "").lower())))
            z = math.fsum(map(known.__getitem__, parts)) + bias
            return 1 / (1 + math.exp(-max(-700.0, min(700.0, z))))

        for texts in batches:
            yield texts.map(score).astype(float)

    return toxicity


def training_texts(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``toxic`` of labelled documents, about ``most`` of them at most."""
    marked = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    share = min(1.0, most / max(marked.count(), 1))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    # `most` bounds the chosen labels, so that they can be sent to every task
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """Fit on the labelled documents and return the scoring function for a text column.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``toxic``.  Rows whose label is null are not learned from.  Other columns
    of either table are not read.
    """
    return scorer(fit(training_texts(docs, labels)))
