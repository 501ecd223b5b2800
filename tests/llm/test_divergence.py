"""The divergence audit against whole-number arithmetic in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from landfall.llm.divergence import source_divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def plain_divergence(rows) -> list[tuple]:
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        words = WORD.findall(text.translate(A_TO_Z))
        groups.add((lang, source))
        counts[lang, source].update(words)
        documents[lang].update(set(words))
    found = []
    for lang in {g[0] for g in groups}:
        kept = [w for w, n in documents[lang].items() if n >= 10]
        sources = [s for other, s in groups if other == lang]
        in_lang = sum((counts[lang, s] for s in sources), Counter())

        def shares(words: Counter) -> dict[str, int]:
            total = sum(words[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (words[w] + 2) // total for w in kept}

        def apart(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        of = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(in_lang)
        for source in sources:
            pairs = [(sum(apart(of[source][w], of[s][w]) for w in kept), s) for s in sources if s != source]
            terms = [(apart(of[source][w], whole[w]), w) for w in kept
                     if counts[lang, source][w] and of[source][w] > whole[w]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(items, key=lambda item: (-item[0], item[1].encode()))[:most]
                found += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(found)


# Made-up texts: two sources with tied words, one without kept terms, nulls and a language of rare words.
ODD = ([("xx", s, f"same words tie UÉ ué {s} {s}") for s in "ababababababababababc"] + [("xx", None, None), ("xx", "d", "once")]
       + [(None, "a", "x y"), ("yy", "a", "rare Words"), ("yy", "b", ""), ("yy", "b", "")]
       + [("zz", f"s{i % 3}", "".join(f"t{chr(97 + j)} " * (1 + (i * j) % 4) for j in range(26))) for i in range(30)])
SCHEMA = "lang string, source string, text string"


def test_odd_rows_match_plain_arithmetic(spark):
    found = source_divergence(spark.createDataFrame(ODD, SCHEMA).selectExpr("*", "1 AS n", "text AS term"))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_divergence(ODD)


def test_documents_match_plain_arithmetic(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("lang", "source", "text")
    assert sorted(map(tuple, source_divergence(docs).collect())) == plain_divergence(map(tuple, docs.collect()))


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
