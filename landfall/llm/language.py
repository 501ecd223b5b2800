"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum, over all ways to cut it into pieces, of
the product of their probabilities; a forward pass over the word's bytes gives
it without listing the cuts.  A text's score is the product over its words.

The probabilities are learned by expectation-maximisation: a forward-backward
pass counts how often each piece is expected in the words of a language, and
those counts, summed by Spark, give the next probabilities.  It learns from at
most about ``sample`` labelled texts per language.  Only the vocabulary times
the number of languages ever reaches the driver.

Words are runs of letters in lower case.  A text that is null or has no letter
gets the language ``und`` and score 0; so does every text if nothing is
labelled.  A label that is null teaches nothing.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from landfall.llm.tables import REMEMBERED, fold, merge_ranks, release_memory, stored

UNKNOWN = "und"
ROUNDS = 2
#: Letters of a long run that are scored together, so that products stay above the smallest double.
STRETCH = 12
#: Signs such as ½ and ², which count as word characters but are no letters.
NUMBER_SIGNS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha())
WORD = re.compile(r"[^\W\d_%s]{1,%d}" % (NUMBER_SIGNS, STRETCH))
#: The same with those signs, which is several times as fast.
SIGNED_WORD = re.compile(r"[^\W\d_]{1,%d}" % STRETCH)
#: Texts whose new words are scored in one go.
TOGETHER = 500
#: Count that every piece has in every language beforehand.
PRIOR = 0.01


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case, long ones in stretches."""
    text = text.lower()
    found = SIGNED_WORD.findall(text)
    return found if not found or "".join(found).isalpha() else WORD.findall(text)


class Pieces:
    """All places where a piece of the vocabulary fits into given words."""

    def __init__(self, vocabulary: list[str]):
        self.lengths = np.array([len(p) for p in vocabulary])
        self.matches = ahocorasick.Automaton()
        for i, piece in enumerate(vocabulary):
            self.matches.add_word(piece, i)
        self.matches.make_automaton()

    def lattice(self, words: list[str]) -> Lattice:
        texts = [(" " + w).encode("utf-8").decode("latin-1") for w in words]
        sizes = np.array([len(t) for t in texts])
        starts = np.cumsum(sizes + 1) - sizes - 1
        found = np.fromiter(self.matches.iter("\0".join(texts)), dtype=[("end", "i8"), ("piece", "i8")])
        after = found["end"] + 1
        offset = after - starts[np.searchsorted(starts, found["end"], "right") - 1]
        # Matches come by growing end, so a stable sort leaves them in order within each offset.
        order = np.argsort(offset.astype(np.uint8), kind="stable")
        after, piece = after[order], found["piece"][order]
        steps = np.flatnonzero(np.diff(offset[order], prepend=-1, append=-1))
        return Lattice(starts, starts + sizes, after - self.lengths[piece], after, piece, steps)


@dataclass
class Lattice:
    """Words laid end to end; each edge is a piece between two places, in order of its end within a word."""

    starts: np.ndarray
    ends: np.ndarray
    before: np.ndarray
    after: np.ndarray
    piece: np.ndarray
    steps: np.ndarray

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """Probability of each word's text up to each place, summed over its cuts (a column per language)."""
        reach = np.zeros((self.ends[-1] + 1, chance.shape[1]))
        reach[self.starts] = 1
        for a, b in zip(self.steps, self.steps[1:]):
            to = self.after[a:b]
            first = np.flatnonzero(np.diff(to, prepend=-1))
            reach[to[first]] = np.add.reduceat(reach[self.before[a:b]] * chance[self.piece[a:b]], first)
        return reach

    def expected(self, chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, given how often each word occurs."""
        reach = self.forward(chance[:, None])[:, 0]
        rest = np.zeros(len(reach))
        rest[self.ends] = counts / reach[self.ends]
        for a, b in reversed(list(zip(self.steps, self.steps[1:]))):
            np.add.at(rest, self.before[a:b], rest[self.after[a:b]] * chance[self.piece[a:b]])
        return np.bincount(self.piece, reach[self.before] * chance[self.piece] * rest[self.after], len(chance))


@dataclass
class LanguageModel:
    """Piece probabilities: a row per piece of the vocabulary, a column per language."""

    languages: list[str]
    vocabulary: list[str]
    chance: np.ndarray


def _vocabulary(folder: str | None) -> list[str]:
    return [t.decode("latin-1") for t in merge_ranks(folder) if b"\0" not in t]


def learn_languages(labelled: DataFrame, sample: int = 3000, folder: str | None = None) -> LanguageModel:
    """A model from the columns ``text`` and ``lang``, from about ``sample`` texts per language at most."""
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    vocabulary = _vocabulary(folder)
    languages = sorted(sizes)
    chance = np.full((len(vocabulary), len(languages)), 1 / len(vocabulary))
    if not languages:
        return LanguageModel(languages, vocabulary, chance)
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20))

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter((lang, word) for lang, text in zip(batch["lang"], batch["text"])
                           for word in words_of(text))
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["lang", "word", "n"])

    words = stored(chosen.mapInPandas(count_words, "lang string, word string, n long")
                   .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    context = labelled.sparkSession.sparkContext
    for _ in range(ROUNDS):
        model = context.broadcast(LanguageModel(languages, vocabulary, chance))

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known = model.value
            pieces = Pieces(known.vocabulary)
            for batch in batches:
                for lang, part in batch.groupby("lang"):
                    n = pieces.lattice(part["word"].tolist()).expected(
                        known.chance[:, known.languages.index(lang)], part["n"].to_numpy(float))
                    at = np.flatnonzero(n)
                    yield pd.DataFrame({"lang": lang, "piece": at, "n": n[at]})
            del pieces
            release_memory()

        counts = np.full(chance.shape, PRIOR)
        for r in (words.mapInPandas(expect, "lang string, piece long, n double")
                  .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()):
            counts[r["piece"], languages.index(r["lang"])] += r["n"]
        chance = counts / counts.sum(axis=0)
    return LanguageModel(languages, vocabulary, chance)


class TextScores:
    """Log-probabilities of texts in every language, remembering those of words."""

    def __init__(self, model: LanguageModel):
        self.chance = model.chance
        self.pieces = Pieces(model.vocabulary)
        self.rows: dict[str, int] = {"": 0}
        self.scores = np.zeros((1, self.chance.shape[1] + 1))

    def keep(self, chunks: set[str]) -> None:
        """Forget all chunks but these."""
        self.scores = self.scores[[self.rows[c] for c in chunks]]
        self.rows = {c: row for row, c in enumerate(chunks)}

    def learn(self, chunks: list[str]) -> None:
        """Score chunks between white space, each with its number of words in the last column."""
        words = [words_of(c) for c in chunks]
        flat = [w for ws in words for w in ws]
        scores = np.zeros((len(chunks), self.chance.shape[1] + 1))
        if flat:
            lattice = self.pieces.lattice(flat)
            logs = np.log(lattice.forward(self.chance)[lattice.ends])
            owner = np.repeat(np.arange(len(chunks)), [len(ws) for ws in words])
            np.add.at(scores[:, :-1], owner, logs)
            scores[:, -1] = np.bincount(owner, minlength=len(chunks))
        self.rows.update(zip(chunks, range(len(self.scores), len(self.scores) + len(chunks))))
        self.scores = np.concatenate([self.scores, scores])

    def of(self, texts: list[str | None]) -> np.ndarray:
        """A row for each text: its log-probability in every language, then its number of words."""
        # The empty chunk keeps a row for texts without any.
        chunks = [["", *(text or "").split()] for text in texts]
        used = set().union(*chunks)
        new = used - self.rows.keys()
        if new:
            if len(self.rows) > 2 * REMEMBERED:
                # Chunks that occur again are likely to be common ones.
                self.keep(used - new)
            self.learn(list(new))
        sizes = np.array([len(c) for c in chunks])
        rows = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(chunks)), np.int64, sizes.sum())
        return np.add.reduceat(self.scores[rows], np.cumsum(sizes) - sizes)


def with_language(df: DataFrame, model: LanguageModel, text: str = "text", out: str = "language") -> DataFrame:
    """``df`` with a column ``out``: a struct of ``lang_pred`` and ``score`` (its posterior probability)."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, scores = shared.value.languages, TextScores(shared.value)
        for texts in batches:
            found = []
            for at in range(0, len(texts), TOGETHER):
                for *logs, words in scores.of(texts.iloc[at:at + TOGETHER].tolist()):
                    if not words or not languages:
                        found.append((UNKNOWN, 0.0))
                        continue
                    best = int(np.argmax(logs))
                    found.append((languages[best], float(1 / np.exp(np.array(logs) - logs[best]).sum())))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])
        del scores
        release_memory()

    return df.withColumn(out, identify(F.col(text)))


def document_languages(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The predicted language of every document, learned from those outside fold 2 of 4.

    One row per document: ``doc_id``, ``held_out`` (in that fold), ``lang_pred``, ``score``.
    """
    held_out = fold(F.col("doc_id"), 4) == 2
    model = learn_languages(docs.where(~held_out), folder=folder)
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")
