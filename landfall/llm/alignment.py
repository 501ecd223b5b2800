"""Alignment of two tokenizers over the same bytes, with links counted over the whole corpus.

A text is encoded by a byte-level vocabulary (A) and by a piece vocabulary (B).
Where tokens of both end at the same byte the text falls into groups; every A
token of a group is linked with every B token of it.

A stretch of bytes gives a *fragment*: tokens of a group that an earlier stretch
began (the open prefix), closed groups, and tokens whose group ends later (the open
suffix).  Fragments of neighbouring stretches join into one by closing the group
between them, and it doesn't matter which neighbours are joined first.  Documents
of more than ``PART`` characters are cut at arbitrary places into such stretches,
which Spark spreads over tasks and joins in a tree, ``JOINED`` neighbours at a time.

Both tokenizers start afresh at a single space between two other characters, so
words are encoded and aligned once and remembered.  A stretch that begins or ends
inside a word takes those tokens of the word that end within it.

How many documents hold a link is looked up block by block: the different links of
``BLOCK`` documents are shuffled, and each block gets back the counts of its own.

A text that is null or empty, or that one vocabulary cannot give back byte by byte
(such as one that holds U+2581, which stands for a space in B), has no tokens:
zeros and an empty digest.  Rows that repeat or lack a ``doc_id`` count as documents
of their own.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from base64 import b64decode
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, functions as F

from landfall.llm.byte_pair import SPLIT
from landfall.llm.tables import REMEMBERED, Remembered, release_memory, stored

#: The byte-level vocabulary as merge ranks, and the piece vocabulary.
BYTES_FILE, PIECES_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: Characters of a stretch of a long document.
PART = 32_768
#: Neighbouring fragments that one step of the tree joins.
JOINED = 8
#: Texts whose new words are encoded in one go.
TOGETHER = 500
#: Documents whose links are counted and looked up together.
BLOCK = 1024
#: A link is the number ``a * PIECES + b``, which 32 bits hold for vocabularies of up to 65,536 ids.
PIECES = 1 << 16

#: Single spaces at which both tokenizers start afresh.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class Fragment(NamedTuple):
    """Tokens and groups of a stretch of bytes; ``closed`` tells whether a group ends within it.

    Without such an end all tokens stand in the prefix.  Ids of open tokens are packed as 32-bit
    integers.  ``links`` holds the links of the closed groups as 32-bit and ``times`` how often each
    occurs as 64-bit integers; a link may stand there repeatedly.  ``exact`` is false if a vocabulary
    can't give the text back.
    """

    prefix_a: bytes = b""
    prefix_b: bytes = b""
    closed: bool = False
    n_groups: int = 0
    groups: str = ""
    links: bytes = b""
    times: bytes = b""
    suffix_a: bytes = b""
    suffix_b: bytes = b""
    n_a: int = 0
    n_b: int = 0
    exact: bool = True


FRAGMENT = ("prefix_a binary, prefix_b binary, closed boolean, n_groups long, groups string, links binary, "
            "times binary, suffix_a binary, suffix_b binary, n_a long, n_b long, exact boolean")


def pack(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def close(a: tuple[int, ...], b: tuple[int, ...]) -> tuple[str, bytes, bytes]:
    """The text, the links and their numbers of a group of the tokens ``a`` and ``b``."""
    text = f"{','.join(map(str, a))}|{','.join(map(str, b))}"
    # A long group repeats few tokens, so its links are counted rather than listed.
    many_a, many_b = Counter(a), Counter(b)
    return (text, pack([x * PIECES + y for x in many_a for y in many_b]),
            array("q", [m * n for m in many_a.values() for n in many_b.values()]).tobytes())


def join(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring stretches."""
    total = {"n_a": left.n_a + right.n_a, "n_b": left.n_b + right.n_b, "exact": left.exact and right.exact}
    if not left.closed:
        return right._replace(prefix_a=left.prefix_a + right.prefix_a, prefix_b=left.prefix_b + right.prefix_b, **total)
    between = left.suffix_a + right.prefix_a, left.suffix_b + right.prefix_b
    if not right.closed:
        return left._replace(suffix_a=between[0], suffix_b=between[1], **total)
    groups, links, times = [left.groups, right.groups], b"", b""
    if between[0]:
        text, links, times = close(*(tuple(memoryview(ids).cast("I")) for ids in between))
        groups.insert(1, text)
    return Fragment(
        left.prefix_a, left.prefix_b, True, left.n_groups + right.n_groups + len(groups) - 2,
        ";".join(filter(None, groups)), left.links + links + right.links, left.times + times + right.times,
        right.suffix_a, right.suffix_b, **total)


def whole(found: Fragment) -> Fragment:
    """The fragment of a whole text, whose first group has nothing before it."""
    return join(Fragment(closed=True), found)


class Aligner:
    """Encodes and aligns texts, remembering words."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, BYTES_FILE), "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bytes = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES_FILE))
        self.tokens_a = sorted(ranks, key=ranks.get)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.tokens_b = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                         for i, name in enumerate(names)]
        self.known: dict[str, Fragment] = {}
        self.groups = Remembered(lambda tokens: close(*tokens))

    def encode(self, words: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids of every word with a space before it, in both vocabularies."""
        return zip([self.bytes.encode_ordinary(" " + w) for w in words], self.pieces.encode(words, num_threads=1))

    def align(self, word: str, a: list[int], b: list[int]) -> Fragment:
        """The fragment of a whole word with a space before it."""
        tokens_a, tokens_b = [self.tokens_a[i] for i in a], [self.tokens_b[i] for i in b]
        if not b"".join(tokens_a) == b"".join(tokens_b) == b" " + word.encode():
            return Fragment(closed=True, exact=False)
        found = []
        i = j = 0
        while i < len(a):
            first_a, first_b = i, j
            ahead = len(tokens_a[i]) - len(tokens_b[j])
            i, j = i + 1, j + 1
            while ahead:
                if ahead < 0:
                    ahead += len(tokens_a[i])
                    i += 1
                else:
                    ahead -= len(tokens_b[j])
                    j += 1
            found.append(self.groups[tuple(a[first_a:i]), tuple(b[first_b:j])])
        groups, links, times = zip(*found)
        return Fragment(closed=True, n_groups=len(found), groups=";".join(groups), links=b"".join(links),
                        times=b"".join(times), n_a=len(a), n_b=len(b))

    def learn(self, texts: list[list[str]]) -> None:
        """Align those words of ``texts`` that aren't remembered."""
        if len(self.known) > 2 * REMEMBERED:
            self.known.clear()
        new = list(set().union(*texts) - self.known.keys())
        self.known.update((w, self.align(w, a, b)) for w, (a, b) in zip(new, self.encode(new)))

    def inner(self, words: list[str]) -> Fragment:
        """The fragment of whole words that are remembered."""
        if not words:
            return Fragment()
        _, _, _, n_groups, groups, links, times, _, _, n_a, n_b, exact = zip(*map(self.known.__getitem__, words))
        return Fragment(closed=True, n_groups=sum(n_groups), groups=";".join(groups), links=b"".join(links),
                        times=b"".join(times), n_a=sum(n_a), n_b=sum(n_b), exact=all(exact))

    def edge(self, word: str, after: int, until: int) -> Fragment:
        """The fragment of those bytes of a word (with a space before it) that follow ``after``, up to ``until``."""
        if not self.known[word].exact:
            return self.known[word]
        (a, b), = self.encode([word])
        ends_a, ends_b = ([*accumulate(len(tokens[i]) for i in ids)] for ids, tokens in
                          ((a, self.tokens_a), (b, self.tokens_b)))
        found, start = Fragment(), after
        for end in sorted({*ends_a} & {*ends_b} | {until}):
            if after < end <= until:
                ids_a, ids_b = ([i for i, at in zip(ids, ends) if start < at <= end]
                                for ids, ends in ((a, ends_a), (b, ends_b)))
                found = join(found, Fragment(pack(ids_a), pack(ids_b), end in ends_a and end in ends_b,
                                             n_a=len(ids_a), n_b=len(ids_b)))
                start = end
        return found

    def stretch(self, words: list[str], after: int, until: int) -> Fragment:
        """The fragment of the bytes that follow ``after``, up to ``until``, of words with a space before each.

        Only the first word may begin before the stretch and only the last one may end behind it.
        """
        sizes = [len(w.encode()) + 1 for w in words]
        last = until - sum(sizes[:-1])
        if len(words) == 1:
            return self.edge(words[0], after, until)
        return reduce(join, [self.edge(words[0], after, sizes[0]), self.inner(words[1:-1]), self.edge(words[-1], 0, last)])


def stretches(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Cut a text, with a space before it, into stretches of ``size`` characters.

    Each comes with the whole words around it, its first byte among theirs and the byte behind its last.
    A stretch is longer where it takes more to reach a space between words, so that no word is encoded
    for more than two stretches.
    """
    text = " " + text
    places = np.array([0, *(m.start() for m in BETWEEN_WORDS.finditer(text)), len(text)])
    at = 0
    while at < len(text):
        begin = places[np.searchsorted(places, at, "right") - 1]
        end = min(len(text), max(at + size, places[np.searchsorted(places, at, "right")]))
        words = text[begin:places[np.searchsorted(places, end, "left")]]
        after = len(text[begin:at].encode())
        yield words[1:], after, after + len(text[at:end].encode())
        at = end


def _in_parts(df: DataFrame, size: int) -> DataFrame:
    """Stretches of every text with ``row``, ``doc_id``, their number ``part`` and that of all ``parts``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                found = pd.DataFrame(stretches(text, size), columns=["words", "after", "until"])
                yield found.assign(row=row, doc_id=doc_id, part=range(len(found)), parts=len(found))

    return df.mapInPandas(cut, f"words string, after long, until long, row long, {_doc_id(df)}, part long, parts long")


def _doc_id(df: DataFrame) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}"


def _joined(fragments: DataFrame) -> DataFrame:
    """One fragment per text, joined in a tree: each step joins up to ``JOINED`` neighbours."""
    def together(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        found = reduce(join, (Fragment(*f) for f in group[list(Fragment._fields)].itertuples(index=False)))
        return pd.DataFrame([found]).assign(row=key[0], doc_id=group["doc_id"].iloc[0], part=key[1],
                                            parts=-(-group["parts"].iloc[0] // JOINED))

    while (fragments.agg(F.max("parts")).first()[0] or 1) > 1:
        fragments = stored(fragments.groupBy("row", F.floor(F.col("part") / JOINED).alias("part"))
                           .applyInPandas(together, fragments.schema))
    return fragments


ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, times binary")


def _summed(links: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different links in order, each with the sum of its ``times``."""
    order = np.argsort(links, kind="stable")
    links = links[order]
    first = np.flatnonzero(np.diff(links.astype(np.int64), prepend=-1))
    return links[first], np.add.reduceat(times[order], first) if len(first) else times


def _result(found: Fragment) -> tuple:
    """The columns ``ALIGNED`` of a whole text."""
    found = whole(found)
    if not found.exact or not found.n_a:
        return 0, 0, 0, 0, "", b"", b""
    links, times = _summed(np.frombuffer(found.links, np.uint32), np.frombuffer(found.times, np.int64))
    return (found.n_a, found.n_b, found.n_groups, int(times.sum()), hashlib.sha256(found.groups.encode()).hexdigest(),
            links.tobytes(), times.tobytes())


def alignments(docs: DataFrame, folder: str | None = None, part: int = PART) -> DataFrame:
    """Groups and links of every text: ``doc_id`` and the columns ``ALIGNED``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    docs = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    long = F.coalesce(F.char_length("text") > part, F.lit(False))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(folder)
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                some = batch.iloc[at:at + TOGETHER]
                texts = [BETWEEN_WORDS.split(t) if t else [] for t in some["text"]]
                aligner.learn(texts)
                found = pd.DataFrame([_result(aligner.inner(words)) for words in texts], columns=_names(ALIGNED))
                yield found.assign(doc_id=some["doc_id"].to_numpy())
        del aligner
        release_memory()

    def align_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(folder)
        for batch in batches:
            for _, some in batch.groupby(np.arange(len(batch)) // 8):
                texts = [BETWEEN_WORDS.split(t) for t in some["words"]]
                aligner.learn(texts)
                found = pd.DataFrame([aligner.stretch(*s) for s in zip(texts, some["after"], some["until"])])
                yield pd.concat([found, some[["row", "doc_id", "part", "parts"]].reset_index(drop=True)], axis=1)
        del aligner
        release_memory()

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_result(Fragment(*f)) for f in batch[list(Fragment._fields)].itertuples(index=False)]
            yield pd.DataFrame(found, columns=_names(ALIGNED)).assign(doc_id=batch["doc_id"])

    doc_id = _doc_id(docs)
    # Long documents come unevenly, so their stretches are dealt anew over all tasks.
    cut = _in_parts(docs.where(long), part).repartition(docs.sparkSession.sparkContext.defaultParallelism)
    fragments = stored(cut.mapInPandas(align_parts, f"{FRAGMENT}, row long, {doc_id}, part long, parts long"))
    return docs.where(~long).mapInPandas(align, f"{ALIGNED}, {doc_id}").unionByName(
        _joined(fragments).mapInPandas(finish, f"{ALIGNED}, {doc_id}"))


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def aligned_documents(docs: DataFrame, folder: str | None = None, part: int = PART) -> DataFrame:
    """How the tokens of both vocabularies align in every document, and how common their links are.

    One row per document: ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``
    (links that no other link of their A token exceeds in documents), ``count_sum`` (the documents that
    hold a link, summed over links) and ``groups_sha256``.
    """
    found = stored(alignments(docs, folder, part)
                   .withColumn("block", F.floor(F.monotonically_increasing_id() / BLOCK)))

    def different(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, some in batch.groupby("block"):
                links, docs = np.unique(np.frombuffer(b"".join(some["links"]), np.uint32), return_counts=True)
                yield pd.DataFrame({"block": block, "link": links.astype(np.int64), "docs": docs})

    in_block = found.select("block", "links").mapInPandas(different, "block long, link long, docs long")
    counts = stored(in_block.groupBy("link").agg(F.sum("docs").alias("count")))
    # One row per A id at most.
    best = {r["a"]: r["best"] for r in counts.groupBy(F.floor(F.col("link") / PIECES).alias("a"))
            .agg(F.max("count").alias("best")).collect()}
    highest = np.zeros(PIECES, np.int64)
    highest[list(best)] = list(best.values())

    def look_up(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("link")
        link, count = known["link"].to_numpy(), known["count"].to_numpy()
        is_best = count == highest[link // PIECES]
        n_best, count_sum = [], []
        for links, times in zip(texts["links"], texts["times"]):
            at = np.searchsorted(link, np.frombuffer(links, np.uint32))
            times = np.frombuffer(times, np.int64)
            n_best.append(int(times[is_best[at]].sum()))
            count_sum.append(int((times * count[at]).sum()))
        return texts.drop(columns=["links", "times", "block"]).assign(n_best=n_best, count_sum=count_sum)

    counted = in_block.select("block", "link").join(counts, "link")
    result = (f"{_doc_id(docs)}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
              "groups_sha256 string")
    return found.groupBy("block").cogroup(counted.groupBy("block")).applyInPandas(look_up, result)
