"""Language identification in two levels: first the language family, then the language within it.

A text is the relative frequencies of its hashed letter groups (one to three letters, word ends marked). One
linear classifier per family decides between families. Within a family, a linear support vector machine for
every pair of languages votes; these see nothing but the two closely related languages they separate. All of
them are linear, so each distinct word's share in the decisions is computed once per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.common import fold, held_out, map_batches, portions
from tracelake.llm.words import split_words

# ISO 639-1 codes by family; a code that is not listed forms a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is", "lb"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl", "oc"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz"],
    "indic": ["hi", "mr", "ne", "bn", "pa", "gu"],
}
UNKNOWN = "und"
DIMENSIONS = 1 << 12
#: Texts that a model learns from at most, shared evenly by the languages.
SAMPLE = 2400


def family_of(lang: str) -> str:
    return next((f for f, members in FAMILIES.items() if lang in members), lang)


@cache
def _letters() -> np.ndarray:
    """Which characters are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def letter_groups(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Letter groups of all words, for each length from one to three: which word, and the group's bucket."""
    lower = pc.utf8_lower(pa.array(words, pa.large_string())).to_numpy(zero_copy_only=False)
    codes = np.frombuffer(f" {' '.join(lower)} ".encode("utf-32-le"), dtype="<u4")
    blank = codes == 32
    kept = blank | _letters()[codes]
    owner = (np.cumsum(blank, dtype=np.int32) - 1)[kept]
    codes, blank = codes[kept].astype(np.uint32), blank[kept]
    step, spread = np.uint32(0x01000193), np.uint32(0x9E3779B1)

    def bucket(groups: np.ndarray) -> np.ndarray:
        return (groups * spread >> np.uint32(32 - 12)).astype(np.int32)

    yield owner[~blank], bucket(codes[~blank])
    pair, inside = codes[:-1] * step + codes[1:], ~(blank[:-1] & blank[1:])
    yield np.where(blank[1:], owner[:-1], owner[1:])[inside], bucket(pair[inside])
    inside = ~blank[1:-1]
    yield owner[1:-1][inside], bucket((pair[:-1] * step + codes[2:])[inside])


@dataclass
class LanguageModel:
    """Weights of all classifiers, one column each: the families' first, then the pairs'."""

    families: list[str]
    members: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray

    def decide(self, margins: np.ndarray) -> tuple[str, float]:
        """The language and a confidence from 0 to 1."""
        sure = 1 / (1 + np.exp(-2 * np.clip(margins, -30, 30)))
        by_family = sure[:len(self.families)]
        best = int(np.argmax(margins[:len(self.families)]))
        share = float(by_family[best] / by_family.sum()) if len(self.families) > 1 else 1.0
        langs = self.members[self.families[best]]
        if len(langs) == 1:
            return langs[0], share
        votes, trust = dict.fromkeys(langs, 0.0), dict.fromkeys(langs, 0.0)
        for (a, b), p in zip(self.pairs, sure[len(self.families):]):
            if a in votes:
                votes[a if p >= 0.5 else b] += 1
                trust[a] += float(p)
                trust[b] += 1 - float(p)
        lang = max(langs, key=lambda x: (votes[x], trust[x]))
        return lang, share * trust[lang] / (len(langs) - 1)


def linear_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine (squared hinge loss); ``y`` holds 1 and -1.

    Both classes weigh the same. Accelerated gradient steps over all rows; the columns of ``x`` are of about unit scale.
    """
    cost = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    v = np.ones(x.shape[1], dtype=np.float32) / np.sqrt(x.shape[1])
    for _ in range(10):  # largest curvature, for the step length
        v = x.T @ (cost * (x @ v))
        top = float(np.linalg.norm(v)) or 1.0
        v /= top
    rate = 1 / (2 * (top + 1) + penalty)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    b = ahead_b = 0.0
    for step in range(1, steps + 1):
        slope = -2 * cost * y * np.maximum(0, 1 - y * (x @ ahead + ahead_b))
        new, new_b = ahead - rate * (x.T @ slope + penalty * ahead), ahead_b - rate * float(slope.sum())
        pull = step / (step + 3)
        ahead, ahead_b = new + pull * (new - w), new_b + pull * (new_b - b)
        w, b = new, new_b
    return w, b


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from at most ``sample`` texts with a known language, none of them held out; None if there are none."""
    known = docs.where((fold(id_col) != 1) & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    n_langs = known.select(lang_col).distinct().count()
    if not n_langs:
        return None
    order = Window.partitionBy("lang").orderBy("mixed", "id")
    chosen = (known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("mixed"))
                   .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= max(1, sample // n_langs))
                   .select(F.col("id").alias("chosen_id"), F.col("lang").alias("chosen_lang")).distinct())
    texts = known.join(F.broadcast(chosen), (known[id_col] == F.col("chosen_id")) & (known[lang_col] == F.col("chosen_lang"))) \
                 .select(known[text_col].alias("text"), known[lang_col].alias("lang"))

    def work(cols: dict) -> dict:
        words = split_words(cols["text"])
        owner, groups = map(np.concatenate, zip(*letter_groups(words.distinct)))
        groups, starts = words.lists(groups[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words.distinct)))
        known = np.flatnonzero(np.diff(starts))
        return {"lang": cols["lang"].take(pa.array(known)),
                "x": [(np.bincount(groups[starts[i]:starts[i + 1]], minlength=DIMENSIONS) / (starts[i + 1] - starts[i]))
                      .astype(np.float16).tobytes() for i in known.tolist()]}

    rows = map_batches(texts, "lang string, x binary", work).collect()  # at most ``sample`` rows of 8 KB
    if not rows:
        return None
    x = np.empty((len(rows), DIMENSIONS), dtype=np.float32)
    langs = np.array([r.lang for r in rows])
    while rows:  # one copy at a time: this runs in the memory of the Spark driver
        row = rows.pop()
        x[len(rows)] = np.frombuffer(row.x, dtype=np.float16)
    return fit(x, langs)


def fit(x: np.ndarray, langs: np.ndarray) -> LanguageModel:
    """Train every classifier on rows of letter-group frequencies, which are scaled in place."""
    known = sorted(set(langs.tolist()))
    families = sorted({family_of(x) for x in known})
    members = {f: [x for x in known if family_of(x) == f] for f in families}
    pairs = [p for f in families for p in combinations(members[f], 2)]
    mean = x.mean(axis=0)
    x -= mean
    spread = np.sqrt(np.einsum("ij,ij->j", x, x) / len(x)) + 1e-4
    x /= spread * np.sqrt(np.float32(x.shape[1]))
    family = np.array([family_of(x) for x in langs])
    fits = [linear_svm(x, np.where(family == f, 1, -1).astype(np.float32)) for f in families]
    for a, b in pairs:
        own = (langs == a) | (langs == b)
        fits.append(linear_svm(x[own], np.where(langs[own] == a, 1, -1).astype(np.float32)))
    weights = np.stack([w for w, _ in fits], axis=1) / (spread * np.sqrt(len(spread)))[:, None]
    return LanguageModel(families, members, pairs, weights.astype(np.float32),
                         np.array([b for _, b in fits]) - mean @ weights)


def identify(model: LanguageModel | None) -> Callable[[Column], Column]:
    """A column function from text to struct(lang_pred, score); score runs from 0 to 1.

    Texts that are null or have no letter, and all texts when ``model`` is None, get `und` and score 0.
    """
    @F.arrow_udf("lang_pred string, score double")
    def found(texts: pa.Array) -> pa.Array:
        langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        for start, length in portions(texts) if model else []:
            words = split_words(texts.slice(start, length))
            rows = np.zeros((len(model.bias) + 1, len(words.distinct)))
            for owner, groups in letter_groups(words.distinct):
                for row, weights in zip(rows, [*model.weights.T, None]):
                    row += np.bincount(owner, None if weights is None else weights[groups], len(row))
            sums = words.sums(rows.T)
            for i in np.flatnonzero(sums[:, -1]).tolist():
                langs[start + i], scores[start + i] = model.decide(sums[i, :-1] / sums[i, -1] + model.bias)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang_pred", "score"])

    return found


def predict(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, held_out, lang_pred and score (see ``identify``) of every row of ``docs``; other columns are ignored."""
    return (docs.select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"),
                        identify(model)(F.col(text_col)).alias("found"))
                .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def keep_identified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    languages: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` in which a learned language is found, one of ``languages`` if given.

    Texts without a letter go. Without any known language to learn from nothing can be told apart, and all other rows stay.
    """
    model = train(docs, id_col, text_col, lang_col)
    if model is None:
        return docs.where(F.coalesce(docs[text_col].rlike(r"\p{L}"), F.lit(False)))
    found = identify(model)(docs[text_col])["lang_pred"]
    return docs.where(found != UNKNOWN if languages is None else found.isin(languages))
