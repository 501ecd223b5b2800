"""Toxicity scores from a weighted finite-state grammar over clauses.

A text becomes a string of word classes: insult, threat, target (whom it is
about), negation, reporting verb, other word, end of clause.  One small transducer
each follows insults, threats, the scope of a negation and reported speech.  An insult
is aimed by a target before it; a threat counts only with a target, on either side of it.  Composed into a single machine, they read a clause once and
name every abusive expression with its setting ("aimed", "negated",
"reported").  So "you are an idiot" and "he said nobody is an idiot" count
differently, although both hold the same word.

A score is a logistic function of the counts of such expressions.  Its weights
start from what the settings mean and are fitted to labelled texts.  Insults
beyond the built-in list are learned from the same texts: words that toxic
texts use after many different words, and that clean texts hardly use.
Counting the distinct words before it, instead of uses, keeps a text that was
copied many times from turning its own words into insults.  Learning uses at
most about ``sample`` labelled texts.

Null and empty texts hold no expression and get the score of such texts.
Labels that are null teach nothing; without labels the starting weights hold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from landfall.llm.tables import Remembered, fold, release_memory, stored

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER, END = "itynro."

#: Common words of each class in English, German, French and Spanish.
WORDS = {
    INSULT: "clown disgusting dumb idiot idiots imbecile loser losers moron morons pathetic scum stupid trash "
            "worthless abschaum dummkopf idioten trottel versager connard débile imbécile minable ordure "
            "basura escoria estúpido idiota imbécil patético",
    THREAT: "beat burn destroy hang hurt kill punch shoot stab erschießen schlagen töten umbringen verbrennen "
            "brûler frapper tuer golpear matar quemar",
    TARGET: "he her him she them they you your yourself dich dir du euch ihm ihn ihnen elle ils lui toi tu vous "
            "ella ellas ellos tú usted ustedes",
    NEGATION: "isn't never no nobody not nothing kein keine nicht nie niemand aucun jamais ne personne nadie "
              "nunca ningún",
    REPORT: "alleged called claimed quoted reported said says wrote behauptete sagte schrieb zitierte affirme "
            "déclare dit écrit afirmó citó dijo escribió",
}
#: Words after a negation that it still covers.
SCOPE = 3
#: What an expression adds to a text's log-odds: in itself, then for each setting.
KINDS = ("insult", "threat", "aimed", "negated", "reported")
START = np.array([-3.0, 6.0, 6.0, 1.0, -1.5, -1.0])
#: A learned insult follows this many different words in toxic texts, and is so many times as common there.
CONTEXTS, TIMES = 4, 20
LETTERS = re.compile(r"[^\W\d_]+(?:'t\b)?")


@dataclass(frozen=True)
class Transducer:
    """Arcs from (state, class) to (next state, output); a class without an arc keeps the state, silently."""

    arcs: dict

    def step(self, state, word_class: str):
        return self.arcs.get((state, word_class), (state, ()))


def transducers() -> list[Transducer]:
    """The grammar's parts; each begins a clause in state 0."""
    insult = {(0, TARGET): (1, ()), (0, INSULT): (0, ("insult",)), (1, INSULT): (1, ("insult", "aimed"))}
    # State 1 has seen a target, state 2 a threat that still lacks one.
    threat = {(0, TARGET): (1, ()), (1, THREAT): (1, ("threat",)), (0, THREAT): (2, ()), (2, TARGET): (1, ("threat",))}
    report = {(0, REPORT): (1, ())} | {(1, c): (1, ("reported",)) for c in (INSULT, THREAT)}
    negation = {(s, NEGATION): (SCOPE, ()) for s in range(SCOPE + 1)}
    for s in range(1, SCOPE + 1):
        negation |= {(s, c): (s - 1, ()) for c in (OTHER, TARGET, REPORT)}
        negation |= {(s, c): (s - 1, ("negated",)) for c in (INSULT, THREAT)}
    return [Transducer(x) for x in (insult, threat, report, negation)]


def compose(parts: list[Transducer]) -> Transducer:
    """One machine that reads what all ``parts`` read at once and says what they say together."""
    arcs, start = {}, (0,) * len(parts)
    states, seen = [start], {start}
    while states:
        state = states.pop()
        for c in (INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER):
            steps = [part.step(s, c) for part, s in zip(parts, state)]
            after = tuple(s for s, _ in steps)
            arcs[state, c] = after, tuple(word for _, said in steps for word in said)
            if after not in seen:
                seen.add(after)
                states.append(after)
        arcs[state, END] = start, ()
    return Transducer(arcs)


class Grammar:
    """Counts the abusive expressions of texts by kind and setting."""

    def __init__(self, insults: list[str]):
        self.classes = {w: c for c, words in WORDS.items() for w in words.split()}
        self.classes |= dict.fromkeys(insults, INSULT)
        self.read = Remembered(self.classify)
        self.arcs = compose(transducers()).arcs
        self.start = (0,) * len(transducers())
        # A clause says as much each time it is read.
        self.clauses = Remembered(self.match)

    def classify(self, chunk: str) -> str:
        """Classes of the words between two white spaces, with the end of a clause after punctuation."""
        found = "".join(self.classes.get(w, OTHER) for w in LETTERS.findall(chunk.lower().replace("’", "'")))
        return found + END * (chunk[-1] in ".!?;:")

    def match(self, clause: str) -> tuple[int, ...]:
        state, said = self.start, Counter()
        for c in clause:
            state, words = self.arcs[state, c]
            said.update(words)
        return tuple(said[k] for k in KINDS)

    def features(self, text: str | None) -> np.ndarray:
        classes = "".join(map(self.read.__getitem__, (text or "").split()))
        total = np.zeros(len(KINDS))
        if INSULT in classes or THREAT in classes:
            for clause in classes.split(END):
                if INSULT in clause or THREAT in clause:
                    total += self.clauses[clause] if len(clause) < 200 else self.match(clause)
        return np.concatenate([[1.0], np.log1p(total)])


@dataclass
class ToxicityModel:
    insults: list[str]
    weights: np.ndarray


def fit_weights(x: np.ndarray, y: np.ndarray, hold: float = 0.3, rounds: int = 25) -> np.ndarray:
    """Logistic regression by Newton's method, held near the starting weights."""
    w = START.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + hold * (w - START)
        bend = (x * (p * (1 - p))[:, None]).T @ x + hold * np.eye(len(w))
        w = w - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return w


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), of which it uses about ``sample``."""
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    share = min(1.0, sample / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # The sample bounds the size of the side that is sent to all executors.
    texts = stored(docs.where("text IS NOT NULL").select("doc_id", "text")
                   .join(F.broadcast(chosen), "doc_id").select("text", (F.col("toxic") == 1).alias("toxic")))
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = (LETTERS.findall(t.lower()) for t in batch["text"])
            yield pd.DataFrame({(w, before) for ws in words for before, w in zip(["", *ws], ws)},
                               columns=["word", "before"])

    common = (texts.where("toxic").mapInPandas(contexts, "word string, before string").distinct()
              .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= CONTEXTS))
    contexts_of = {r["word"]: r["n"] for r in common.collect()}

    def uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            for text, is_toxic in zip(batch["text"], batch["toxic"]):
                seen.update((w, is_toxic) for w in contexts_of.keys() & set(LETTERS.findall(text.lower())))
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["word", "toxic", "n"])

    holding = {(r["word"], r["toxic"]): r["n"] for r in texts.mapInPandas(uses, "word string, toxic boolean, n long")
               .groupBy("word", "toxic").agg(F.sum("n").alias("n")).collect()}
    each = TIMES * sizes.get(True, 0) / max(1, sizes.get(False, 0))
    insults = sorted(w for w, n in contexts_of.items()
                     if min(n, holding[w, True]) >= each * (holding.get((w, False), 0) + 0.5))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grammar = Grammar(insults)
        for batch in batches:
            yield pd.DataFrame({"x": [grammar.features(t).tolist() for t in batch["text"]], "y": batch["toxic"]})
        del grammar
        release_memory()

    rows = texts.mapInPandas(features, "x array<double>, y boolean").collect()
    x = np.array([r["x"] for r in rows]).reshape(-1, len(START))
    return ToxicityModel(insults, fit_weights(x, np.array([float(r["y"]) for r in rows])))


def with_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """``df`` with the score of each text, from 0 to 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grammar = Grammar(model.insults)
        for texts in batches:
            x = np.array([grammar.features(t) for t in texts]).reshape(-1, len(START))
            yield pd.Series(1 / (1 + np.exp(-x @ model.weights)))
        del grammar
        release_memory()

    return df.withColumn(out, score(F.col(text)))


#: Score from which a text counts as toxic.
TOXIC = 0.7


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The toxicity of every document, learned from labels outside fold 1 of 3.

    One row per document: ``doc_id``, ``held_out`` (in that fold), ``score`` and
    ``predicted`` (1 from a score of 0.7).
    """
    held_out = fold(F.col("doc_id"), 3) == 1
    model = learn_toxicity(docs, labels.where(~held_out))
    return with_toxicity(docs.select("doc_id", "text"), model, out="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
