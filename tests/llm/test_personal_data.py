"""Identifiers found by form against plain regular expressions, and by context in made-up texts."""

from __future__ import annotations

import hashlib
import re

from landfall.llm.personal_data import document_identifiers

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
SCHEMA = "doc_id long, text string"

# Made-up identifiers, broken ones and long runs that resemble the start of one.
ODD = [None, "", "a@b.c%d@e.f @x.y z@w", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004 1.2.3", "+1 (2) 3 +4915112345678 +1+2+",
       "é😀 4111 1111 1111 1111 4111-1111-1111-1112x", "9" * 5000, "x@" + "b." * 5000 + "c", "1 " * 20_000,
       "+(" * 1000 + "+1" + "(" * 3000, "jo@a.org jo@a.org", "jo@a.org jo@a.org"]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain_seeds(text: str | None) -> str:
    found = []
    for order, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(place for *_, place in sorted(found))


def test_seeds_match_plain_expressions(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(10**6 + i, t) for i, t in enumerate(ODD)], SCHEMA))
    found = document_identifiers(docs.selectExpr("*", "'x' AS kind", "1 AS row", "2 AS found"))
    assert found.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    texts = dict(map(tuple, docs.collect()))
    rows = found.collect()
    assert len(rows) == len(texts)
    for r in rows:
        seeds = plain_seeds(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(seeds.encode()).hexdigest(), r["doc_id"]
        assert [r[f"n_{kind}"] for kind in FORMS] == [len(re.findall(f"{kind}:", seeds)) for kind in FORMS]
        assert set(filter(None, seeds.split(","))) <= set(r["spans"].split(","))


def test_a_run_of_characters_takes_linear_time(spark):
    docs = spark.createDataFrame([(1, "a" * 1_000_000), (2, "a." * 300_000 + "@b"), (3, "7" * 1_000_000)], SCHEMA)
    assert {r["spans"] for r in document_identifiers(docs).collect()} == {""}


def found_by_context(spark, texts: list[str]) -> dict[str, list[str]]:
    rows = document_identifiers(spark.createDataFrame([*enumerate(texts)], SCHEMA)).collect()
    seeds = {t: plain_seeds(t).split(",") for t in texts}
    places = {texts[r["doc_id"]]: [p for p in r["spans"].split(",") if p and p not in seeds[texts[r["doc_id"]]]] for r in rows}
    return {t: [t[int(a):int(b)] for _, a, b in (p.split(":") for p in found)] for t, found in places.items() if found}


# Made-up contacts: three phone numbers and three addresses teach the words before them.
TAUGHT = ["call me on +44 20 7946 0018 or", "Call me on +44 20 7946 0019.", "so call me on +44 20 7946 0020",
          "write to jo@a.org now", "write to jo@b.org now", "write to jo@c.org now"]


def test_contexts_find_unseen_identifiers(spark):
    new = {"call me on 020 7946 0021 please": ["020 7946 0021"], "write to jo at d dot org now": ["jo at d dot org"],
           # Found through its other occurrence, as nothing is known of "dial".
           "dial 020 7946 0021": ["020 7946 0021"]}
    others = ["we met at noon dot three", "order 020 7946 0033 came", "in 2024 and 17 or 2,300"]
    assert found_by_context(spark, [*TAUGHT, *new, *others]) == new


def test_later_rounds_learn_from_found_identifiers(spark):
    numbers = ["020 7946 0021", "020 7946 0022", "020 7946 0023"]
    bridge = [f"{words} {n}" for n in numbers for words in ("call me on", "please dial")]
    found = found_by_context(spark, [*TAUGHT, *bridge, "please dial 020 7946 0099"])
    assert found["please dial 020 7946 0099"] == ["020 7946 0099"]


def test_words_before_numbers_of_all_kinds_are_not_trusted(spark):
    numbers = [f"see me on {n}" for n in (12, 345, 6789, 2024)]
    assert found_by_context(spark, [*TAUGHT[:3], *numbers, "me on 020 7946 0021"]).get("me on 020 7946 0021") is None


def test_no_documents(spark):
    assert document_identifiers(spark.createDataFrame([], SCHEMA)).count() == 0
