"""How far the words of each source stray from those of its language and of other sources.

Every language keeps the terms that stand in at least ``LEAST`` of its documents.
A source and its language give each of those terms a share in billionths,
smoothed so that absent terms have one too; the divergence of two shares ``p`` and
``q`` is ``(p - q)**2 div (p + q)``.  All arithmetic is on whole numbers.

A term's share depends only on how often it occurs, so the divergence is worked out
once for each *cell* of counts, times the number of terms in the cell.  For the terms
that set a source apart, a source's cells are merged by value and ranked by the number
of terms they hold in all; only the cells that reach the first ``SHOWN`` ranks are
spelled out as terms.

A null text, language or source counts as an empty one.  Repeated rows count each time.
A source without kept terms is compared by the smoothed shares alone; in a language
without kept terms all values are zero and no terms are listed.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from landfall.llm.tables import stored
from landfall.operators.ranking import top_k_per_group

#: Documents of a language in which a term stands at least.
LEAST = 10
#: Terms listed for each source.
SHOWN = 10
#: Runs of ASCII letters and of all characters beyond ASCII, in UTF-8 with lower-case letters.
TERM = re.compile(rb"[a-z\x80-\xff]+")


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and its documents ``docs``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, documents = defaultdict(Counter), defaultdict(Counter)
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms = TERM.findall(text.encode().lower())  # of bytes, only A to Z have lower-case forms
                found[lang, source].update(terms)
                documents[lang, source].update(set(terms))
            for (lang, source), terms in found.items():
                rows = [(lang, source, t.decode(), n, documents[lang, source][t]) for t, n in terms.items()]
                yield pd.DataFrame(rows, columns=["lang", "source", "term", "n", "docs"], dtype=object)

    counted = docs.mapInPandas(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: str, total: str) -> Column:
    """Smoothed share, in billionths, of a term that occurs ``count`` times among ``total`` (column names)."""
    return F.expr(f"1 + (1000000000BD * ({count} + 2)) div greatest({total} + 2 * n_terms, 1)")


def divergence(p: str = "p", q: str = "q") -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of every two sources of a language, summed over its kept terms.

    Terms that both sources use are counted by their two counts.  How many terms only one of them
    uses, or neither, follows from the counts of each source alone, so a rare term is never paired
    with the sources that lack it.
    """
    def cells_of(df: DataFrame, *cells: tuple[str, str, str]) -> DataFrame:
        return df.select("lang", "source", "item", F.inline(F.array(*[
            F.struct(F.expr(a).alias("a"), F.expr(b).alias("b"), F.expr(m).alias("m")) for a, b, m in cells])))

    both = terms.select("lang", F.expr("""inline(flatten(transform(by_source, x -> transform(
        filter(by_source, y -> y.source > x.source),
        y -> struct(x.source AS source, y.source AS item, x.n AS a, y.n AS b)))))""")).groupBy(
        "lang", "source", "item", "a", "b").agg(F.count("*").alias("m"))
    used = terms.select("lang", F.inline("by_source")).groupBy("lang", "source", "n").agg(F.count("*").alias("m"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("item_total"))
    first = F.col("source") < F.col("item")
    one = used.join(others, "lang").where("source <> item").select(
        "lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item"),
        F.when(first, F.col("n")).otherwise(0).alias("a"), F.when(first, 0).otherwise(F.col("n")).alias("b"), "m")
    two = groups.join(others, "lang").where(first)
    cells = (cells_of(both, ("a", "b", "m"), ("a", "0L", "-m"), ("0L", "b", "-m"), ("0L", "0L", "m"))
             .unionByName(cells_of(one, ("a", "b", "m"), ("0L", "0L", "-m")))
             .unionByName(cells_of(two, ("0L", "0L", "n_terms"))))
    values = (cells.groupBy("lang", "source", "item", "a", "b").agg(F.sum("m").alias("m"))
              .join(two, ["lang", "source", "item"])
              .select("lang", "source", "item", "m", share("a", "total").alias("p"), share("b", "item_total").alias("q"))
              .groupBy("lang", "source", "item").agg(F.sum(F.col("m") * divergence()).alias("value")))
    mirrored = values.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.unionByName(mirrored).withColumn("rank", F.row_number().over(by_value))


def _terms(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The terms that each source uses more than its language, furthest apart first."""
    used = terms.select("lang", "term", F.col("n").alias("in_lang"), F.inline("by_source")).withColumn(
        "group", F.struct("lang", "source"))
    cells = (used.groupBy("group", "lang", "source", "n", "in_lang").agg(F.count("*").alias("m"))
             .join(groups, ["lang", "source"])
             .select("group", "n", "in_lang", "m", share("n", "total").alias("p"), share("in_lang", "lang_total").alias("q"))
             .where("p > q").select("group", "n", "in_lang", "m", divergence().alias("value")))
    # Every value holds a term at least, so the first SHOWN values hold the first SHOWN terms.
    values = top_k_per_group(cells.groupBy("group", "value").agg(F.sum("m").alias("m")), "group", [F.desc("value")],
                             SHOWN, key="value")
    before = F.sum("m").over(Window.partitionBy("group").orderBy(F.desc("value")).rowsBetween(
        Window.unboundedPreceding, -1))
    reached = values.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < SHOWN)
    chosen = cells.join(reached.select("group", "value"), ["group", "value"]).select("group", "n", "in_lang", "value")
    found = top_k_per_group(used.join(chosen, ["group", "n", "in_lang"]), "group", [F.desc("value"), F.asc("term")],
                            SHOWN, key="term")
    return found.select("lang", "source", F.col("term").alias("item"), "value", "rank")


def source_divergence(docs: DataFrame) -> DataFrame:
    """The divergence of every source from the others of its language, and the terms that set it apart.

    Columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1 for each source and
    part, largest value first, then by the item's UTF-8 bytes).  In the part ``pair`` items are sources,
    in ``term`` the first ``SHOWN`` terms.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # A kept term's row lists the sources that use it; their number squared is that of the result's rows.
    terms = stored(term_counts(docs).groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("by_source"))
        .where(F.col("docs") >= LEAST))
    per_lang = terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("n_terms"))
    per_source = terms.select("lang", F.inline("by_source")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(docs.select("lang", "source").distinct().join(per_source, ["lang", "source"], "left")
                    .join(per_lang, "lang", "left").fillna(0, ["total", "lang_total", "n_terms"]))
    parts = [found.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
             for part, found in (("pair", _pairs(terms, groups)), ("term", _terms(terms, groups)))]
    return parts[0].unionByName(parts[1])
