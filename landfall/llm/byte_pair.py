"""Byte-level BPE encoding by backtracking over longest matches, and decoding.

A text is cut by the vocabulary's split pattern and each piece is encoded
alone.  The bytes of a piece are mapped to Latin-1 characters, as which the trie
of all tokens holds them.  The encoder walks left to right, asks the trie for the
longest match at each place, takes the longest token that may follow the one
before it, and steps back to a shorter one where nothing fits.  Two tokens may stand side
by side exactly if merging their joined bytes gives those two tokens again; a
sequence whose neighbours all agree is the one that rank-ordered merging
produces.  The answers for pairs are remembered, and a position found to be a
dead end is never entered again, so the time is linear in the piece.

Token ids are kept packed, as little-endian unsigned 32-bit integers, the
layout of training shards.  A null text is encoded as an empty one.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, functions as F

from landfall.llm.tables import Remembered, merge_ranks, release_memory

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Texts whose results are returned at once.
TOGETHER = 500

#: Rank of what never happens.
NEVER = 1 << 32


def merge(piece: bytes, ranks: dict[bytes, int], until: int = 1) -> list[bytes]:
    """Tokens of a short ``piece``: the lowest-ranked neighbours merge first, down to ``until`` parts."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > until:
        joined = [ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        best = min(joined)
        if best == NEVER:
            break
        i = joined.index(best)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


def merge_cuts(ranks: dict[bytes, int]) -> array:
    """For each token, the length of the left one of the two parts that merge into it.

    It is 0 for single bytes and -1 for tokens that merging never makes.
    """
    cuts = array("h")
    for token in ranks:
        halves = merge(token, ranks, until=2)
        cuts.append(-1 if len(halves) > 2 else len(halves[0]) if len(halves) == 2 else 0)
    return cuts


class Encoder:
    """Encodes texts, remembering the token ids of words and the pairs of tokens that may meet."""

    def __init__(self, ranks: dict[bytes, int], cuts: array | None = None):
        self.ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.cuts = {token: cut for token, cut in zip(self.ids, cuts or merge_cuts(ranks)) if cut >= 0}
        self.matches = ahocorasick.Automaton()
        for token in self.cuts:
            self.matches.add_word(token, len(token))
        self.longest = max(map(len, self.cuts))
        self.pieces = regex.compile(SPLIT).findall
        self.inner_space = re.compile(r"\s \s").search
        self.parts = Remembered(self.encode_piece)
        self.spaced = Remembered(self.encode_spaced)
        self.shorter = Remembered(lambda token: self.longest_token(token[:-1]))
        self.agree = Remembered(lambda pair: self.may_follow(*pair))
        self.left_edge = Remembered(lambda token: self.edge(token, left=True))
        self.right_edge = Remembered(lambda token: self.edge(token, left=False))

    def edge(self, token: str, left: bool) -> tuple[tuple[str, int], ...]:
        """The parts at one edge of a token while it is built, smallest first, each with the rank of the
        merge that absorbs it."""
        found = [(token, NEVER)]
        while cut := self.cuts[token]:
            rank = self.ids[token]
            token = token[:cut] if left else token[cut:]
            found.append((token, rank))
        return tuple(reversed(found))

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging the joined bytes of two tokens gives the two tokens back.

        It doesn't if, at some moment, a part at the right edge of the first and one at the
        left edge of the second merge before either is absorbed by its own token.  Of equal
        ranks the leftmost merges first.
        """
        ends, starts = self.right_edge[left], self.left_edge[right]
        i = j = 0
        while True:
            (end, end_gone), (start, start_gone) = ends[i], starts[j]
            crossing = self.ids.get(end + start, NEVER)
            if crossing < end_gone and crossing <= start_gone and crossing != NEVER:
                return False
            if end_gone == start_gone == NEVER:
                return True
            if end_gone <= start_gone:
                i += 1
            else:
                j += 1

    def longest_token(self, text: str) -> str:
        """The longest token that ``text`` begins with, or an empty string."""
        return next((text[:size] for size in range(len(text), 0, -1) if text[:size] in self.cuts), "")

    def backtrack(self, text: str) -> list[str]:
        longest, size_at, known, shorter, agree = (self.longest, self.matches.longest_prefix, self.cuts, self.shorter,
                                                   self.agree)
        dead: set[int] = set()
        tokens: list[str] = []
        at, last, end, token = 0, "", len(text), text[:size_at(text[:longest])]
        if token not in known:  # the trie also matches the beginnings of tokens
            token = shorter[token]
        while True:
            while token and (at + len(token) in dead or last and not agree[last, token]):
                token = shorter[token]
            if token:
                tokens.append(token)
                at += len(token)
                if at == end:
                    return tokens
                last = token
                token = text[at:at + size_at(text[at:at + longest])]
                if token not in known:
                    token = shorter[token]
            else:
                dead.add(at)
                token = tokens.pop()
                at -= len(token)
                token = shorter[token]
                last = tokens[-1] if tokens else ""

    def encode_piece(self, piece: str) -> bytes:
        text = piece if piece.isascii() else piece.encode("utf-8").decode("latin-1")
        tokens = [text] if text in self.ids else self.backtrack(text)
        return array("I", map(self.ids.__getitem__, tokens)).tobytes()

    def encode_word(self, word: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, self.pieces(word)))

    def encode_spaced(self, word: str) -> bytes:
        """Packed token ids of a space and the word after it."""
        if word.isascii() and word.isalpha():  # the split pattern leaves it whole
            return self.encode_piece(" " + word)
        return self.encode_word(" " + word)

    def encode(self, text: str | None) -> bytes:
        """Packed token ids.

        The split pattern always cuts before a space that doesn't stand inside a longer run of
        white space, so a text without such inner spaces is encoded word by word.
        """
        if not text:
            return b""
        if self.inner_space(text):
            return self.encode_word(text)
        first, *rest = text.split(" ")
        return self.encode_word(first) + b"".join(map(self.spaced.__getitem__, rest))


def _decode(packed: bytes, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, memoryview(packed).cast("I"))) if packed else b""


def _tokens(ranks: dict[bytes, int]) -> dict[int, bytes]:
    return {rank: token for token, rank in ranks.items()}


def with_token_ids(df: DataFrame, text: str = "text", ids: str = "token_ids", decoded: str | None = None,
                   folder: str | None = None) -> DataFrame:
    """``df`` with a binary column of each text's packed token ids (empty for a null text).

    ``decoded`` names a further column for the bytes that the ids stand for.  They are decoded in
    the same pass over the texts, so that a task needs a single Python worker for both.
    """
    ranks = merge_ranks(folder)
    shared = df.sparkSession.sparkContext.broadcast((ranks, merge_cuts(ranks)))

    @F.pandas_udf("ids binary, decoded binary" if decoded else "ids binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, tokens = Encoder(*shared.value), _tokens(shared.value[0])
        for batch in batches:
            # Results leave in small parts, as those of a whole batch can take more memory than its texts.
            for at in range(0, len(batch), TOGETHER):
                found = pd.DataFrame({"ids": [encoder.encode(t) for t in batch.iloc[at:at + TOGETHER]]}, dtype=object)
                if decoded:
                    found["decoded"] = [_decode(packed, tokens) for packed in found["ids"]]
                yield found
        # The encoder and what it remembers refer to each other, and an idle worker would keep them.
        del encoder
        release_memory()

    found = encode(F.col(text))
    return df.withColumns({ids: found["ids"]} | ({decoded: found["decoded"]} if decoded else {}))


def with_decoded_bytes(df: DataFrame, ids: str = "token_ids", out: str = "decoded",
                       folder: str | None = None) -> DataFrame:
    """``df`` with a binary column of the bytes that packed token ids stand for (null ids: empty)."""
    ranks = df.sparkSession.sparkContext.broadcast(merge_ranks(folder))

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = _tokens(ranks.value)
        for packed in batches:
            yield pd.Series([_decode(p, tokens) for p in packed], dtype=object)

    return df.withColumn(out, decode(F.col(ids)))


def encode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the packed
    ids) and ``decoded_sha256``.
    """
    return with_token_ids(docs.select("doc_id", "text"), decoded="decoded", folder=folder).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
