"""Text operators on small rows and against plain counts; the odd rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from landfall.llm import byte_pair, interpolation, language, mixing, page_text, quotes, toxicity
from landfall.llm.tables import fold, merge_ranks, table

ODD = ["", None, "   ", "a" * 3000, " " * 500 + "x", "It's  1st\n \n é\U0001F600 ½ \x1c", "same words", "same words"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None, "extra") for i, t in enumerate(ODD)] + [(None, "no id", "en", "s", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")


def test_token_ids_match_the_public_encoder(spark, sf01, odd_docs):
    own = tiktoken.Encoding("own", pat_str=byte_pair.SPLIT, mergeable_ranks=merge_ranks(), special_tokens={})
    docs = table(spark, sf01, "documents").select("doc_id", "text").unionByName(odd_docs.select("doc_id", "text"))
    for r in byte_pair.with_decoded_bytes(byte_pair.with_token_ids(docs)).collect():
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == own.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]).decode() == (r["text"] or "")
    digests = {r["doc_id"]: r for r in byte_pair.encode_documents(odd_docs).collect()}
    assert digests[1]["n_tokens"] == 0 and digests[1]["ids_sha256"] == hashlib.sha256(b"").hexdigest()


def test_languages_of_held_out_documents(spark, sf01, odd_docs):
    docs = table(spark, sf01, "documents")
    right = language.document_languages(docs).where("held_out").join(docs, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    found = {r["doc_id"]: r["lang_pred"] for r in language.document_languages(odd_docs).collect()}
    assert len(found) == len(ODD) + 1 and found[0] == found[1] == found[2] == "und" and found[3] == "en"
    assert language.document_languages(odd_docs.limit(0)).count() == 0


def test_signs_for_numbers_are_no_letters():
    assert language.WORD.findall("½ ² x² Ⅷ 一 ß 12_a") == ["x", "一", "ß", "a"]
    for text in ("½ ² X² Ⅷ 一 ß 12_a", "Ab½cd-" + "Éa" * 20, "İx", "12", ""):
        assert language.words_of(text) == language.WORD.findall(text.lower())


def test_common_chunks_are_scored_once(monkeypatch):
    monkeypatch.setattr(language, "REMEMBERED", 1)
    pieces = [" ", "a", "b", "c", " a"]
    scores = language.TextScores(language.LanguageModel(["x", "y"], pieces, np.linspace(0.1, 0.5, 10).reshape(5, 2)))
    learned, learn = [], scores.learn
    monkeypatch.setattr(scores, "learn", lambda chunks: (learned.extend(chunks), learn(chunks)))
    first = scores.of(["a b, c", None])
    assert scores.of(["a", "ab"])[0].tolist() == scores.of(["a"])[0].tolist()
    assert sorted(learned) == ["a", "ab", "b,", "c"] and len(scores.rows) == len(scores.scores) == 3
    assert np.allclose(scores.of(["a b, c", ""]), first)


def test_forward_pass_sums_all_segmentations():
    pieces = [" ", "a", "b", "ab", " a"]
    lattice = language.Pieces(pieces).lattice(["ab", "b"])
    chance = np.array([[0.1], [0.2], [0.3], [0.5], [0.7]])
    assert np.allclose(lattice.forward(chance)[lattice.ends, 0], [0.1 * 0.2 * 0.3 + 0.1 * 0.5 + 0.7 * 0.3, 0.1 * 0.3])


def test_toxicity_of_held_out_documents(spark, sf01, odd_docs):
    docs, labels = table(spark, sf01, "documents"), table(spark, sf01, "labels")
    rows = (toxicity.document_toxicity(docs, labels).where("held_out").join(labels, "doc_id")
            .join(docs.where("lang = 'en'").select("doc_id"), "doc_id").collect())
    assert sum(r["predicted"] == r["toxic"] for r in rows) >= 0.95 * len(rows)
    none = toxicity.document_toxicity(odd_docs, labels.limit(0)).collect()
    assert len(none) == len(ODD) + 1 and all(0 <= r["score"] <= 1 and not r["predicted"] for r in none)


def test_the_grammar_tells_settings_apart():
    kinds = lambda text: dict(zip(toxicity.KINDS, np.expm1(toxicity.Grammar([]).features(text)[1:]).round()))
    assert kinds("You are an idiot.") == {"insult": 1, "threat": 0, "aimed": 1, "negated": 0, "reported": 0}
    assert kinds("It is not trash.")["negated"] == 1
    assert kinds("She wrote: fine. They said that idiot left.")["reported"] == 1
    assert kinds("We kill time.")["threat"] == 0
    assert kinds("You idiot. We kill time.") == {"insult": 1, "threat": 0, "aimed": 1, "negated": 0, "reported": 0}
    for threat in ("I will kill you.", "We will hurt them all.", "Ich werde dich töten."):  # made up
        assert kinds(threat)["threat"] == 1 and kinds(threat)["insult"] == 0
        assert 1 / (1 + np.exp(-toxicity.Grammar([]).features(threat) @ toxicity.START)) >= toxicity.TOXIC


def test_main_text_of_pages():
    page = ("<title>T</title><nav><ul><li>Menu</ul></nav><div class='ad'>Buy &amp; save</div><article><h1>Head</h1>"
            "<p><b>One &lt; two<br><p>End\n of it.</article><footer>Foot")
    assert page_text.main_text(page) == "Head\nOne < two\nEnd of it."
    unmarked = f"<div id=cookie-notice>We bake</div><div><h1>Head</h1><p>{'word ' * 40}</p><p>End.</p></div><form>Name</form>"
    assert page_text.main_text(unmarked) == f"Head\n{('word ' * 40).strip()}\nEnd."
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<p><!-- x") == ""


def test_comments_and_teasers_marked_as_articles_are_left_out():
    text = "word " * 40
    main = f"<article><h1>Head</h1><p>{text}</p></article>"
    want = f"Head\n{text.strip()}"
    for page in (f"{main}<section class=comments><article class='comment-body'><p>I disagree</p></article></section>",
                 f"{main}<article class='comment-body'><p>I disagree</p></article>",
                 f"<aside><article><h2>Also read</h2></article></aside>{main}",
                 f"<div class='has-sidebar no-comments'>{main}</div>", f"<div class='widget'>{main}</div>",
                 f"<nav>Menu<div>{main}"):
        assert page_text.main_text(page) == want, page


def test_every_page_has_a_row(spark):
    rows = [(1, "u", "<p>One", "x"), (1, "u", "<p>One", "x"), (None, None, None, None), (2, "v", "", "x"),
            (3, "w", "<p>" + "long " * 200_000, "x")]  # made-up pages with a column named like a result
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((r["page_id"] or 0, r["n_chars"]) for r in page_text.page_texts(pages).collect())
    assert got == [(0, 0), (1, 3), (1, 3), (2, 0), (3, 999_999)]
    assert page_text.page_texts(pages.limit(0)).count() == 0


def test_short_lines_around_unmarked_text_are_kept():
    head, items = ["A headline of thirty characters", "By Ada Lovelace", "1 March 2026"], ["One", "Two", "Three", "Four", "Five"]
    text = ("word " * 40).strip()
    menu = "".join(f"<p>Link {n}" for n in range(9))
    listed = "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"
    want = "\n".join([*head, text, *items])
    top = f"<h1>{head[0]}</h1><p>{head[1]}</p><p>{head[2]}</p>"
    for page in (f"<nav>Menu</nav>{top}<p>{text}</p>{listed}<footer>Foot</footer>",
                 f"<table><tr><td>{menu}</td><td>{top}<p>{text}</p>{listed}</td><td>{menu}</td></table>",
                 f"<div>{menu}</div><div>{top}<div><p>{text}</p>{listed}</div></div><div>{menu}</div>"):
        assert page_text.main_text(page) == want


def test_base_scores_and_gain_of_the_language_model(spark, sf01, odd_docs):
    docs = table(spark, sf01, "documents").select("doc_id", "text").unionByName(odd_docs.where("doc_id < 3").select(
        (F.col("doc_id") - 10).alias("doc_id"), "text"))
    part = fold(F.col("doc_id"), 7)
    held = {r["doc_id"]: r["f"] == 2 for r in docs.select("doc_id", part.alias("f")).collect()}
    tokens = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter(w for i, words in tokens.items() if not held[i] for w in words)
    n, known = sum(counts.values()), len(counts)
    rows = interpolation.score_texts(docs, part != 2, part == 3).collect()
    assert len(rows) == len(tokens)
    for r in rows:
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["train_tokens"], r["held_out"]) == (len(words), n, held[r["doc_id"]])
        assert r["n_known"] == sum(counts[w] > 0 for w in words)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (n + known + 1)) for w in words), rel_tol=1e-9)
    assert sum(r["score"] - r["base_score"] for r in rows if r["held_out"]) > 0
    assert interpolation.score_texts(docs.limit(0), part != 2, part == 3).count() == 0


def test_budgets_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 100), ("b", "z", 1000)], "d string, s string, tokens long")
    got = {r["branch"]: r["budget"] for r in mixing.share_budgets(leaves, ["d", "s"], {}, 0.18, 1).collect()}
    # Half of 199.8 goes to each domain; what x lacks, its sibling y gets.
    assert {k: round(v, 3) for k, v in got.items()} == {
        '{"d":"a","s":"x"}': 10, '{"d":"a","s":"y"}': 89.9, '{"d":"b","s":"z"}': 99.9}


def test_sources_without_weight_cost_no_budget(spark):
    leaves = spark.createDataFrame([("a", "x", 1000), ("a", "y", 4), ("b", "z", 1000)], "d string, s string, tokens long")
    weight = {"s": "CASE s WHEN 'x' THEN 0 ELSE 1 END"}
    got = {r["branch"]: r["budget"] for r in mixing.share_budgets(leaves, ["d", "s"], weight, 0.4, 1).collect()}
    assert {k: round(v, 3) for k, v in got.items()} == {'{"d":"a","s":"y"}': 4, '{"d":"b","s":"z"}': 797.6}


def test_mixture_meets_its_budgets(spark, sf01, odd_docs):
    docs = table(spark, sf01, "documents")
    rows = mixing.mix(docs, ["lang"], total=0.9, epochs=3).collect()
    taken = Counter()
    for r in rows:
        taken[r["lang"]] += r["tokens"]
    want = docs.agg(F.sum(mixing.count_tokens(F.col("text")))).first()[0] * 0.9 / 4
    assert all(want - 1 <= n <= want + 5000 for n in taken.values()) and len(taken) == 4
    assert max(Counter((r["doc_id"], r["epoch"]) for r in rows).values()) == 1
    assert mixing.mix(odd_docs, ["lang", "source"]).count() >= 5


def test_replies_are_linked_to_what_they_quote(spark):
    rows = [(1, 0, "u", "Shall we meet?\nAt noon"), (1, 1, "a", "> shall we MEET\nYes"), (1, 2, "u", "New topic"),
            (1, 3, "a", "Ada wrote:\n>> Shall we meet?\n> Yes\nFine"), (1, 4, "u", "> never said\nOk"),
            (1, 5, "u", None), (None, 0, "u", "Lost"), (2, 0, "u", "")]  # made-up messages
    got = quotes.link_quotes(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    found = {(r["conv_id"], r["turn"]): (r["text"], r["parent_turn"], r["thread"], r["depth"]) for r in got}
    assert len(got) == len(rows)
    assert found[1, 1] == ("Yes", 0, 0, 1) and found[1, 3] == ("Fine", 1, 0, 2)
    assert found[1, 2] == ("New topic", None, 2, 0) and found[1, 4] == ("Ok", None, 4, 0)
    assert found[1, 5][0] is None and found[None, 0][0] == "Lost"


def test_quotations_are_found_when_repeated_or_wrapped_anew(spark):
    long = "The panels on the north roof give less than we planned. Could you measure them again before Friday?"
    rows = [(1, 0, "Yes."), (1, 1, "Which day?"), (1, 2, "Yes."), (1, 3, "> Yes.\nGood"), (1, 2500, "> Yes.\nLate"),
            (2, 0, long), (2, 1, "Hello"), (2, 2, "> The panels on the north roof give less\n> than we planned. Could you measure\n"
                                                  "> them again before Friday?\nI will"),
            (3, 0, "First item\nSecond item"), (3, 1, "> Second item\nThis one")]  # made-up messages
    messages = spark.createDataFrame([(c, t, "user", text) for c, t, text in rows], "conv_id long, turn int, role string, text string")
    found = {(r["conv_id"], r["turn"]): r["parent_turn"] for r in quotes.link_quotes(messages).collect()}
    assert found == {(c, t): None for c, t, _ in rows} | {(1, 3): 2, (1, 2500): 2, (2, 2): 0, (3, 1): 0}
