"""Language-model scores by deleted interpolation of word n-grams.

The chance of a word after another mixes three estimates: how often it followed
that word in the training texts, how common it is at all, and an equal
share for every known word and the unknown.  The weights depend on how often the
word before was seen, by powers of two.  They are learned by
expectation-maximisation on texts set aside, whose counts are left out of the
estimates while the weights are learned and are added afterwards.

Counts and look-ups travel in one exchange.  Documents are dealt into groups of
some megabytes.  A group lists its distinct words and pairs of words as
hashes, with its own training counts, in one row for each range of hashes.
Each range is summed over all groups and answered in the order in which it
was asked, so a group reads its counts back by position.  A frequent word is
thus one entry for each group.

Tokens are runs of bytes other than ASCII white space, with A-Z in lower case,
and one end for each text.  A null text has only its end.  Rows whose id is null
are scored as well.  Without training texts all words are unknown.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from landfall.session import work_dir

#: Bytes of text in a group.
GROUP_BYTES = 8 << 20
#: Bits of a hash that are kept besides its range, and the bytes they take.
KEPT_BITS, KEPT_BYTES = 40, 5
#: Steps per power of two in which probabilities are summed for learning the weights.
STEPS = 4
ROUNDS = 60
#: Kinds of texts: counted for training, counted after the weights are learned, only scored.
TRAIN, ASIDE, SCORED = 0, 1, 2

END = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))
MIX, SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(32)


@dataclass
class Tokens:
    """The tokens of a group's texts, end to end, by their places among the distinct hashes."""

    firsts: np.ndarray
    kinds: np.ndarray
    codes: np.ndarray
    word: np.ndarray
    pair: np.ndarray

    @property
    def before(self) -> np.ndarray:
        """The word before each token; a text begins after an end."""
        return np.roll(self.word, 1)


def read_tokens(group: pd.DataFrame, range_bits: int) -> Tokens:
    hashes, sizes = [], []
    for text in group["text"]:
        words = (text or "").encode("utf-8").lower().split()
        hashes += [np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), [END]]
        sizes.append(len(words) + 1)
    words = np.concatenate(hashes).astype(np.uint64)
    pairs = (np.roll(words, 1) * MIX) ^ words
    pairs = (pairs ^ (pairs >> SHIFT)) * MIX
    cut = np.uint64(64 - KEPT_BITS - range_bits)
    # The last bit tells pairs from words.
    codes, places = np.unique(np.concatenate([(words >> cut) & ~np.uint64(1), (pairs >> cut) | np.uint64(1)]),
                              return_inverse=True)
    sizes = np.array(sizes)
    return Tokens(np.cumsum(sizes) - sizes, np.repeat(group["kind"].to_numpy(), sizes), codes,
                  places[:len(words)], places[len(words):])


def _ask(range_bits: int):
    def ask(group: pd.DataFrame) -> pd.DataFrame:
        tokens = read_tokens(group, range_bits)
        counted = tokens.kinds != SCORED
        counts = np.bincount(np.concatenate([tokens.word[counted], tokens.pair[counted]]), minlength=len(tokens.codes))
        ranges = (tokens.codes >> np.uint64(KEPT_BITS)).astype(int)
        cuts = np.flatnonzero(np.diff(ranges, prepend=-1, append=-1))
        packed = tokens.codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEPT_BYTES]
        return pd.DataFrame({
            "range": ranges[cuts[:-1]], "group": group["group"].iloc[0], "aside": bool((group["kind"] == ASIDE).any()),
            "codes": [packed[a:b].tobytes() for a, b in zip(cuts, cuts[1:])],
            "counts": [counts[a:b].astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:])]})

    return ask


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    sizes = [len(c) // KEPT_BYTES for c in asked["codes"]]
    codes = np.zeros((sum(sizes), 8), np.uint8)
    codes[:, :KEPT_BYTES] = np.frombuffer(b"".join(asked["codes"]), np.uint8).reshape(-1, KEPT_BYTES)
    distinct, places = np.unique(codes.view("<u8").ravel(), return_inverse=True)
    counts = np.frombuffer(b"".join(asked["counts"]), "<u4")
    aside = np.repeat(asked["aside"].to_numpy(), sizes)
    total = np.bincount(places, counts, len(distinct))
    main = np.bincount(places, counts * ~aside, len(distinct))
    words = distinct % 2 == 0
    ends = np.cumsum(sizes)
    rows = [(total[places[a:b]].astype("<u8").tobytes(), main[places[a:b]].astype("<u8").tobytes() if apart else None)
            for a, b, apart in zip(ends - sizes, ends, asked["aside"])]
    return pd.DataFrame({
        "range": asked["range"], "group": asked["group"], "total": [r[0] for r in rows], "main": [r[1] for r in rows],
        "tokens": int(total[words].sum()), "known": int((total[words] > 0).sum()),
        "main_tokens": int(main[words].sum()), "main_known": int((main[words] > 0).sum())})


@dataclass
class Estimates:
    """Sizes of the training texts and, for each power of two of the context's count, the mixture's weights."""

    tokens: int
    known: int
    weights: np.ndarray | None = None

    def parts(self, tokens: Tokens, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's context class, and its chance after the word before it and by itself."""
        seen = counts[tokens.before]
        after = counts[tokens.pair] / np.maximum(seen, 1)
        return np.frexp(seen)[1], np.minimum(after, 1), counts[tokens.word] / max(self.tokens, 1)


def _counts(answers: pd.DataFrame, column: str) -> np.ndarray:
    return np.frombuffer(b"".join(answers.sort_values("range")[column]), "<u8").astype(float)


def _held_out(estimates: Estimates, range_bits: int):
    def held_out(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """How many tokens have about the same estimates."""
        if group.empty:
            return pd.DataFrame(columns=["context", "after", "alone", "n"])
        context, after, alone = estimates.parts(read_tokens(group, range_bits), _counts(answers, "main"))
        steps = lambda p: np.where(p > 0, np.round(STEPS * np.log2(np.maximum(p, 1e-300))), 1).astype(int)
        found = pd.DataFrame({"context": context, "after": steps(after), "alone": steps(alone), "n": 1})
        return found.groupby(["context", "after", "alone"], as_index=False).sum()

    return held_out


def learn_weights(counts: pd.DataFrame, known: int) -> np.ndarray:
    """Mixture weights of each context class by expectation-maximisation over summed held-out estimates."""
    chance = lambda steps: np.where(steps <= 0, 2.0 ** (np.minimum(steps, 0) / STEPS), 0)
    context, n = counts["context"].to_numpy(int), counts["n"].to_numpy(float)
    p = np.stack([chance(counts["after"].to_numpy(int)), chance(counts["alone"].to_numpy(int)),
                  np.full(len(counts), 1 / (known + 1))], axis=1)
    weights = np.full((65, 3), 1 / 3)
    everywhere = np.full(3, 1 / 3)
    for _ in range(ROUNDS):
        share = p * weights[context]
        share *= (n / share.sum(axis=1))[:, None]
        # A class that was seldom held out leans on the mixture of all.
        everywhere = (share.sum(axis=0) + 1) / (share.sum() + 3)
        sums = np.stack([np.bincount(context, s, 65) for s in share.T], axis=1) + everywhere
        weights = sums / sums.sum(axis=1, keepdims=True)
    # After a word never seen there is no first estimate.
    weights[0, 0] = 0
    weights[0] /= weights[0].sum()
    return weights


def _score(estimates: Estimates, range_bits: int):
    def score(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if group.empty:
            return pd.DataFrame(columns=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])
        tokens, counts = read_tokens(group, range_bits), _counts(answers, "total")
        context, after, alone = estimates.parts(tokens, counts)
        mixed = estimates.weights[context] * np.stack(
            [after, alone, np.full(len(after), 1 / (estimates.known + 1))], axis=1)
        own = counts[tokens.word]
        sums = lambda x: np.add.reduceat(x, tokens.firsts)
        return pd.DataFrame({
            "doc_id": group["doc_id"], "held_out": group["kind"] == SCORED,
            "n_tokens": np.diff(tokens.firsts, append=len(own)), "n_known": sums((own > 0).astype(int)),
            "base_score": sums(np.log10((own + 1) / (estimates.tokens + estimates.known + 1))),
            "score": sums(np.log10(mixed.sum(axis=1)))})

    return score


def score_texts(docs: DataFrame, train: Column, aside: Column) -> DataFrame:
    """Log10 probabilities of all texts, learned from those for which ``train`` holds.

    Where ``aside`` holds too, a text teaches the weights before it is counted.  One row per
    document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (single words, each counted once more than seen) and ``score``.
    """
    size = docs.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    groups = math.ceil(size / GROUP_BYTES)
    range_bits = min(64 - KEPT_BITS, math.ceil(math.log2(groups)))
    kind = F.when(~train, SCORED).when(aside, ASIDE).otherwise(TRAIN)
    # Texts set aside have groups of their own, below zero.
    number = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups))
    texts = docs.select("doc_id", "text", kind.alias("kind")).withColumn(
        "group", F.when(F.col("kind") == ASIDE, -1 - F.floor(number / 7)).otherwise(number).cast("long"))
    kept = f"{work_dir(docs.sparkSession, 'counts')}/answers"
    (texts.groupBy("group").applyInPandas(_ask(range_bits), "range long, group long, aside boolean, codes binary, counts binary")
     .groupBy("range").applyInPandas(_answer, "range long, group long, total binary, main binary, tokens long, known long, "
                                              "main_tokens long, main_known long").write.parquet(kept))
    answers = docs.sparkSession.read.parquet(kept)
    sizes = answers.groupBy("range").agg(*[F.max(c).alias(c) for c in ("tokens", "known", "main_tokens", "main_known")]).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tokens", "known", "main_tokens", "main_known")]).first()

    main = Estimates(sizes["main_tokens"], sizes["main_known"])
    held = (texts.where(F.col("kind") == ASIDE).groupBy("group")
            .cogroup(answers.where("group < 0").select("group", "range", "main").groupBy("group"))
            .applyInPandas(_held_out(main, range_bits), "context int, after int, alone int, n long")
            .groupBy("context", "after", "alone").agg(F.sum("n").alias("n")).toPandas())
    full = Estimates(sizes["tokens"], sizes["known"], learn_weights(held, main.known))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return (texts.groupBy("group").cogroup(answers.select("group", "range", "total").groupBy("group"))
            .applyInPandas(_score(full, range_bits), f"doc_id {doc_id}, held_out boolean, n_tokens long, n_known long, "
                                                     "base_score double, score double")
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(full.tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))
