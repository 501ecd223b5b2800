r"""Personal data in texts: identifiers of fixed forms, and others found through their contexts.

E-mail and IP addresses, payment cards and international phone numbers have forms
that can be checked.  They are the seeds.  The words around the seeds induce lexical
patterns such as ``call me on _``.  A pattern is trusted for a kind if nearly all
known identifiers and numbers in its place are of that kind.  Trusted patterns
then find identifiers in looser forms (``jo at example dot org``, ``030 1234-567``),
whose other contexts count as evidence in the next round.

The patterns, the identifiers and the links between them are tables that Spark scores
anew in each of ``ROUNDS`` rounds.  Common words stand before identifiers of all kinds
and before other numbers, so no kind trusts them.

Positions count code points.  A null text counts as an empty one.  Rows that repeat or
lack a ``doc_id`` count as documents of their own, though patterns count equal
identifiers once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from landfall.llm.tables import stored

#: Share of the known identifiers and numbers in a pattern's place that must be of one kind.
TRUSTED = 0.8
#: Different identifiers that a pattern must have met.
SUPPORT = 3
ROUNDS = 3
#: Characters before and after an identifier in which its context words are sought.
AROUND = 60

KINDS = ("email", "ip", "card", "phone")

# Each form is searched from left to right without going back: where a run of characters has been
# read and nothing follows that fits, no later start within the run could fit either.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Forms that only a trusted pattern makes an identifier.
LOOSE_FORMS = {
    "email": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:\x20?[\[({]at[\])}]\x20?|\x20at\x20)[A-Za-z0-9-]++"
              r"(?:(?:\x20?[\[({]dot[\])}]\x20?|\x20dot\x20|\.)[A-Za-z0-9-]++)++"),
    "ip": r"(?<![0-9])[0-9]{1,3}(?:[\[(]\.[\])][0-9]{1,3}){3}|(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])",
    "card": r"(?<![\w.])[0-9]{4}(?:[./_][0-9]{2,6}){2,4}(?![\w.])",
    "phone": r"(?<![\w+.-])\(?[0-9](?:[\x20()/.-]{0,2}[0-9])++(?!\w)",
}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the checksum of a card number holds."""
    # A doubled digit counts with the sum of its own digits.
    return F.aggregate(
        F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("sum"), F.lit(False).alias("double")),
        lambda so_far, digit: F.struct(
            (so_far["sum"] + F.when(so_far["double"], F.translate(digit, "0123456789", "0246813579")).otherwise(digit)
             .cast("int")).alias("sum"), (~so_far["double"]).alias("double")),
        lambda all_digits: all_digits["sum"] % 10 == 0)


def _holds(kind: Column, value: Column) -> Column:
    """Whether a match of a kind's form is such an identifier."""
    digits = _digits(value)
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (F.when(kind == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$") | ~value.rlike(r"^[0-9.]*$"))
            .when(kind == "card", F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(F.when(value.startswith("+"), 9).otherwise(7), 15))
            .otherwise(True))


def matches(docs: DataFrame) -> DataFrame:
    """``doc_id``, a number ``row`` of its own and ``found``: all matches of all forms, with their surroundings."""
    forms = [(loose, kind, form) for loose, group in ((False, FORMS), (True, LOOSE_FORMS)) for kind, form in group.items()]
    text = F.coalesce("text", F.lit(""))
    columns = []
    for i, (_, _, form) in enumerate(forms):
        fits = text.rlike(form)
        columns += [F.when(fits, F.regexp_extract_all(text, F.lit(form), F.lit(0))).alias(f"values{i}"),
                    F.when(fits, F.split(text, form, -1)).alias(f"gaps{i}")]
    apart = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), *columns)

    def described(i: int, loose: bool, kind: str) -> Column:
        # Between and around n matches lie n + 1 gaps.
        near = F.arrays_zip(F.col(f"values{i}").alias("value"), F.col(f"gaps{i}").alias("gap"),
                            F.slice(f"gaps{i}", F.lit(2), F.size(f"values{i}")).alias("next"))
        found = F.transform(near, lambda m, at: F.struct(
            F.lit(loose).alias("loose"), F.lit(kind).alias("kind"), at.alias("at"), m["value"].alias("value"),
            F.char_length(m["gap"]).alias("gap"), F.right(m["gap"], F.lit(AROUND)).alias("before"),
            F.left(m["next"], F.lit(AROUND)).alias("after")))
        return F.coalesce(F.filter(found, lambda m: m["value"].isNotNull()), F.array().cast(MATCHES))

    return apart.select("doc_id", "row", F.concat(*[described(i, *form[:2]) for i, form in enumerate(forms)]).alias("found"))


def _spans(found: DataFrame) -> DataFrame:
    """Every match with its ``start`` and ``end`` in the text, its ``name`` and the ``patterns`` around it.

    ``holds`` tells whether the match is an identifier of its form.  Equal identifiers have equal names.
    """
    so_far = Window.partitionBy("row", "loose", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    size = F.char_length("value")
    before, after = (F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), F.lit(0)) for side in ("before", "after"))
    last, first = F.try_element_at("words", F.lit(-1)), F.try_element_at(after, F.lit(1))
    patterns = F.array(F.concat(last, F.lit(" _")), F.concat_ws(" ", F.try_element_at("words", F.lit(-2)), last, F.lit("_")),
                       F.concat(last, F.lit(" _ "), first))
    name = F.when(F.col("kind").isin("card", "phone"), _digits(F.col("value"))).otherwise(F.lower("value"))
    return (found.select("row", F.inline("found")).withColumns({
                "end": F.sum(F.col("gap") + size).over(so_far), "words": before,
                "holds": _holds(F.col("kind"), F.col("value"))})
            .select("row", "loose", "kind", "holds", name.alias("name"), (F.col("end") - size).alias("start"), "end",
                    F.when(F.size("words") > 0, F.array_distinct(F.array_compact(patterns))).alias("patterns")))


def _outside(spans: DataFrame, covers: Column) -> DataFrame:
    """The spans that overlap none of those for which ``covers`` holds in their text, without these."""
    upto = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    onward = Window.partitionBy("row").orderBy("start").rangeBetween(0, Window.unboundedFollowing)
    return (spans.withColumns({"reached": F.max(F.when(covers, F.col("end"))).over(upto),
                               "next": F.min(F.when(covers, F.col("start"))).over(onward)})
            .where(~covers & (F.coalesce("reached", F.lit(0)) <= F.col("start"))
                   & (F.coalesce("next", "end") >= F.col("end"))).drop("reached", "next"))


def bootstrap(known: DataFrame, unseen: DataFrame) -> DataFrame:
    """``kind``, ``name`` and ``score`` of the unseen identifiers that trusted patterns find.

    ``known`` and ``unseen`` have one row per ``pattern``, ``kind`` and ``name``; in ``known`` a null kind
    stands for a number that is no identifier.
    """
    found = None
    for _ in range(ROUNDS):
        evidence = known.withColumn("score", F.lit(1.0))
        if found is not None:
            evidence = evidence.unionByName(unseen.join(found, ["kind", "name"]))
        of_kind = evidence.groupBy("pattern", "kind").agg(F.sum("score").alias("score"), F.count("*").alias("names"))
        share = F.col("score") / F.sum("score").over(Window.partitionBy("pattern"))
        trusted = of_kind.withColumn("share", share).where(
            F.col("kind").isNotNull() & (F.col("share") >= TRUSTED) & (F.col("names") >= SUPPORT))
        found = stored(unseen.join(trusted.select("pattern", "kind", "share"), ["pattern", "kind"])
                       .groupBy("kind", "name").agg(F.max("share").alias("score")))
    return found


def personal_data(docs: DataFrame) -> DataFrame:
    """Every identifier in every document: ``doc_id`` and ``spans``.

    Spans are structs of ``start``, ``end``, ``kind`` and ``seed`` (found by its form alone), ordered by start
    and then as the kinds are in ``KINDS``.
    """
    found = stored(matches(docs))
    spans = stored(_spans(found.where(F.size("found") > 0)))
    seeds = spans.where("holds AND NOT loose")
    loose = stored(_outside(spans.where("holds"), ~F.col("loose")))
    numbers = _outside(spans.where("holds OR NOT loose"), F.col("holds")).withColumn("kind", F.lit(None).cast("string"))
    edge = [F.explode("patterns").alias("pattern"), "kind", "name"]
    known = stored(seeds.select(*edge).unionByName(numbers.select(*edge)).distinct())
    unseen = stored(loose.select(*edge).distinct())
    added = loose.join(bootstrap(known, unseen), ["kind", "name"], "left_semi")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), "end", "kind", (~F.col("loose")).alias("seed"))
    per_text = seeds.unionByName(added.select(seeds.columns)).groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    return found.select("doc_id", "row").join(per_text, "row", "left").select("doc_id", F.transform(
        F.coalesce("spans", F.array().cast(per_text.schema["spans"].dataType)),
        lambda s: F.struct(s["start"], s["end"], s["kind"], s["seed"])).alias("spans"))


def document_identifiers(docs: DataFrame) -> DataFrame:
    """Counts and places of the identifiers in every document.

    One row per document: ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the identifiers found by
    their form; ``base_sha256``, the digest of their places; and ``spans``, the places of all identifiers.  Places
    are written ``kind:start:end`` and joined by commas.
    """
    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    seeds = F.filter("spans", lambda s: s["seed"])
    kinds = F.transform("seeds", lambda s: s["kind"])
    counts = [(F.size("seeds") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return personal_data(docs).withColumn("seeds", seeds).select(
        "doc_id", *counts, F.sha2(places(F.col("seeds")), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


MATCHES = "array<struct<loose:boolean,kind:string,at:int,value:string,gap:int,before:string,after:string>>"
