"""Aligned tokenizers against groups and links found one document at a time."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from landfall.llm.alignment import aligned_documents, stretches

# Made-up texts with runs of spaces, odd characters and names of special tokens.
ODD = [None, "", " ", "a  b ", "x" * 5000, "1234567" * 900, "a▁b c", "  " * 3000 + "b", "\n\n a\tb " * 500,
       "naïve café 中文字符。" * 300, "it's 'a' ''s \xa0x　 y", "<|endoftext|> <s> <0x41>", "\0 a \x1c b \x1f", "same text",
       "same text", "word " * 40_000]


def plain_alignment(texts: dict) -> dict:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    # Byte-level tokens write printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    to_byte = {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def bytes_a(i: int) -> bytes:
        return bytes(map(to_byte.__getitem__, first.id_to_token(i)))

    def bytes_b(i: int) -> bytes:
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    found, documents = {}, Counter()
    for key, text in texts.items():
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        all_a, all_b = [*map(bytes_a, a)], [*map(bytes_b, b)]
        if not text or not b"".join(all_a) == b"".join(all_b) == b" " + text.encode():
            found[key] = (0, 0, "", Counter())
            continue
        ends_a, ends_b = [*accumulate(map(len, all_a))], [*accumulate(map(len, all_b))]
        groups, at_a, at_b = [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            to_a, to_b = ends_a.index(end, at_a) + 1, ends_b.index(end, at_b) + 1
            groups.append((a[at_a:to_a], b[at_b:to_b]))
            at_a, at_b = to_a, to_b
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        links = Counter((i, j) for x, y in groups for i in x for j in y)
        documents.update(links.keys())
        found[key] = (len(a), len(b), hashlib.sha256(written.encode()).hexdigest(), links, len(groups))
    best = {}
    for (a, _), n in documents.items():
        best[a] = max(n, best.get(a, 0))
    return {key: (n_a, n_b, *(groups or [0]), sum(links.values()),
                  sum(n for link, n in links.items() if documents[link] == best[link[0]]),
                  sum(n * documents[link] for link, n in links.items()), digest)
            for key, (n_a, n_b, digest, links, *groups) in found.items()}


@pytest.mark.parametrize("part", [32_768, 700])
def test_documents_match_plain_alignment(spark, sf01, part):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").where("doc_id % 4 = 0")
    docs = docs.unionByName(spark.createDataFrame([(10**6 + i, t) for i, t in enumerate(ODD)], docs.schema))
    found = aligned_documents(docs.selectExpr("*", "'x' AS block", "1 AS links"), part=part)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == plain_alignment(dict(map(tuple, docs.collect())))


def test_stretches_cover_the_text_once():
    text = "one two  three" + "x" * 100 + " four five"
    found = [*stretches(text, 10)]
    covered = b"".join((" " + words).encode()[after:until] for words, after, until in found)
    assert covered == b" " + text.encode()
    assert len(found) > 2


def test_repeated_and_missing_ids_and_no_documents(spark):
    schema = "doc_id long, text string"
    twice = aligned_documents(spark.createDataFrame([(1, "some words"), (1, "some words"), (None, "some words")], schema))
    assert [r["count_sum"] for r in twice.collect()] == [3 * r["n_links"] for r in twice.collect()]
    assert aligned_documents(spark.createDataFrame([], schema)).count() == 0
