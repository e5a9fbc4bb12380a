"""Find personal data in documents, and the words that give it away.

Email addresses, IP addresses, payment card numbers and phone numbers are
found by pattern; each is a protected entity.  Other words can reveal an
entity too: a name that only ever stands next to one phone number tells which
number it is.  How strongly a word reveals an entity is measured over the whole
corpus.  Taking every word position as an event, the pointwise mutual
information of a word t and an entity c is log p(c,t) / (p(c) p(t)), where c
covers the positions near its mentions.  It reaches its ceiling, log 1 / p(c),
if t occurs nowhere else.  Words whose share of that ceiling exceeds the
disclosure threshold are sanitised wherever the entity's documents hold them.

Most addresses and numbers are mentioned once, but their owners recur: people
of one company share a mail domain, a network or a block of phone numbers.  So
words are weighed against these owners in the same way.

Only evidence from several different surroundings of an entity, or from several
entities of an owner, counts, so that copies of a single passage do not make
all of its rare words suspicious.

Positions are code points, from the first to past the last character.

Defined results for unusual rows: a null text counts as empty and stays null
when redacted; repeated rows each get the same result; an empty table gives an
empty result.  Existing columns with a result's name are replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook.llm.tables import WORD, read_table, small_enough
from landbook.session import checkpointed

# Each pattern finds the leftmost longest match from the start of a run of
# characters, or from where the last match ended, so no long run is tried twice.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"\A(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|\z)){4}"
KINDS = ("email", "ip", "card", "phone")
#: Code points on either side of an entity that count as near it.
NEAR = 60
#: Rows up to which a table of revealing words is broadcast.
BROADCAST_ROWS = 200_000
#: Spans placed or cut as one group; long lists are not copied for each of their items.
GROUP = 256

SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int")
        doubled = F.when(place % 2 == 1, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _groups(items: Column) -> Column:
    """``items`` cut into arrays of GROUP items."""
    return _let(
        items,
        lambda all_: F.transform(
            F.sequence(F.lit(0), F.floor(F.size(all_) / GROUP)), lambda g: F.slice(all_, (g * GROUP + 1).cast("int"), GROUP)
        ),
    )


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _valid(spans: Column, kind: str) -> Column:
    """The spans whose values are possible ones of their kind."""
    return F.filter(spans, lambda s: _is_valid(kind, s["value"]))


def _is_valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: Column, kind: str) -> Column:
    """All matches of ``pattern``, as spans in order.

    The pieces between the matches and the matches themselves, measured in
    turn, give the positions.
    """
    pairs = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")),
    )

    def place_group(done: Column, group: Column) -> Column:
        before = _end(done, F.lit(0))

        def place(placed: Column, pair: Column) -> Column:
            start = _end(placed, before) + F.length(pair["gap"])
            span = F.struct(
                F.lit(kind).alias("kind"),
                start.cast("int").alias("start"),
                (start + F.length(pair["value"])).cast("int").alias("end"),
                pair["value"].alias("value"),
            )
            return F.concat(placed, F.array(span))

        return F.concat(done, F.aggregate(group, F.array().cast(SPANS), place))

    pairs = F.filter(pairs, lambda p: p["value"].isNotNull())  # the last piece has no match after it
    return F.aggregate(_groups(pairs), F.array().cast(SPANS), place_group)


def _end(spans: Column, otherwise: Column) -> Column:
    """Where the last of ``spans`` ends."""
    return F.when(F.size(spans) > 0, F.element_at(spans, -1)["end"]).otherwise(otherwise)


def find_entities(docs: DataFrame, into: str = "entities") -> DataFrame:
    """``docs`` with the valid spans of the four kinds, by kind and then start."""
    text = F.coalesce("text", F.lit(""))
    found = docs
    has = {"email": text.contains("@"), "phone": text.contains("+") & text.rlike("[0-9]")}
    for kind, pattern in zip(KINDS, (EMAIL, IP, CARD, PHONE)):
        spans = _valid(matches(text, F.lit(pattern), kind), kind)
        worth = has.get(kind, text.rlike("[0-9][^A-Za-z]?[0-9]"))
        found = found.withColumn(f"_{kind}", F.when(worth, spans).otherwise(F.array().cast(SPANS)))
    return found.withColumn(into, F.concat(*[f"_{kind}" for kind in KINDS])).drop(*[f"_{kind}" for kind in KINDS])


def _terms(text: Column) -> Column:
    """Lower-case words of letters in ``text``, two letters at least."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"(?<![\p{L}\p{N}@._])\p{L}{2,}+(?![\p{N}@_])"), F.lit(0))


def owner(entity: Column) -> Column:
    """What an entity shares with others of its owner.

    The domain of an email address, the network of an IP address, the issuer
    of a card, or a phone number without its last four digits.
    """
    value, digits = entity["value"], _digits(entity["value"])
    return (
        F.when(entity["kind"] == "email", F.lower(F.regexp_extract(value, "@.*", 0)))
        .when(entity["kind"] == "ip", F.regexp_extract(value, r"\A.*\.", 0))
        .when(entity["kind"] == "card", F.concat(F.lit("card "), F.substr(digits, F.lit(1), F.lit(6))))
        .otherwise(F.concat(F.lit("+"), F.substr(digits, F.lit(1), F.length(digits) - 4)))
    )


def _surroundings(text: Column, spans: Column) -> Column:
    """Each span ``e`` with the text ``around`` it, taken from the stretch that its group of spans covers."""

    def of_group(group: Column) -> Column:
        first = F.greatest(F.array_min(F.transform(group, lambda e: e["start"])) - NEAR, F.lit(0))
        last = F.array_max(F.transform(group, lambda e: e["end"])) + NEAR
        stretch = F.struct(first.alias("at"), F.substr(text, first + 1, last - first).alias("text"))

        def of_span(part: Column, e: Column) -> Column:
            left = F.greatest(e["start"] - NEAR, F.lit(0))
            before = F.substr(part["text"], left - part["at"] + 1, e["start"] - left)
            after = F.substr(part["text"], e["end"] - part["at"] + 1, F.lit(NEAR))
            return F.struct(e.alias("e"), F.concat(before, F.lit(" @ "), after).alias("around"))

        return _let(stretch, lambda part: F.transform(group, lambda e: of_span(part, e)))

    return F.flatten(F.transform(F.filter(_groups(spans), lambda g: F.size(g) > 0), of_group))


def revealing_terms(found: DataFrame, disclosure: float = 0.8, surroundings: int = 3) -> DataFrame:
    """(value, term) pairs whose mutual information exceeds ``disclosure`` of its ceiling.

    ``found`` has text and entities; values are those of entities or owners.  A
    pair counts from ``surroundings`` different surroundings on, which for an
    owner are those of as many entities.
    """
    near = found.where(F.size("entities") > 0).select(F.inline(_surroundings(F.col("text"), F.col("entities"))))
    near = near.select("e", "around", _terms(F.col("around")).alias("terms"))
    itself = F.struct(F.col("e.value").alias("value"), F.xxhash64("around").alias("place"))
    owned = F.struct(owner(F.col("e")).alias("value"), F.xxhash64("e.value").alias("place"))
    near = near.select(F.inline(F.array(itself, owned)), "terms")
    # most values are met in one surrounding only and need no counts
    often = near.groupBy("value").agg(
        F.count_distinct("place").alias("places"), F.sum(F.size("terms")).alias("n_entity")
    )
    often = often.where(F.col("places") >= surroundings)
    pairs = (
        near.join(often, "value")
        .select("value", "n_entity", "place", F.explode("terms").alias("term"))
        .groupBy("value", "n_entity", "term")
        .agg(F.count(F.lit(1)).alias("n_both"), F.count_distinct("place").alias("places"))
        .where(F.col("places") >= surroundings)
    )
    pairs = checkpointed(pairs)
    wanted = small_enough(checkpointed(pairs.select("term").distinct()), BROADCAST_ROWS)
    if wanted.isEmpty():
        return pairs.select("value", "term")
    words = found.select(F.explode(_terms(F.col("text"))).alias("term"))
    terms = words.join(wanted, "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    total = found.agg(F.sum(F.regexp_count("text", F.lit(WORD)))).first()[0]
    information = F.log(F.col("n_both") * F.lit(float(total)) / (F.col("n_entity") * F.col("n_term")))
    ceiling = F.log(F.lit(float(total)) / F.col("n_entity"))
    return pairs.join(terms, "term").where(information >= disclosure * ceiling).select("value", "term")


def find_personal_data(docs: DataFrame, into: str = "personal", **thresholds) -> DataFrame:
    """``docs`` with all spans: the entities by kind, then revealing terms, each by start."""
    found = find_entities(docs, into)
    terms = checkpointed(revealing_terms(found.select("text", F.col(into).alias("entities")), **thresholds))
    if terms.isEmpty():
        return found
    key = F.xxhash64("text")
    named = (
        found.where(F.size(into) > 0)
        .select(key.alias("_key"), F.explode(into).alias("e"))
        .select("_key", F.explode(F.array("e.value", owner(F.col("e")))).alias("value"))
        .join(small_enough(terms, BROADCAST_ROWS), "value")
        .groupBy("_key")
        .agg(F.array_join(F.array_sort(F.collect_set("term")), "|").alias("_terms"))
    )
    named = small_enough(checkpointed(named), BROADCAST_ROWS)
    pattern = F.concat(F.lit(r"(?i)(?<![\p{L}\p{N}])(?:"), F.col("_terms"), F.lit(r")(?![\p{L}\p{N}])"))
    extra = F.when(F.col("_terms").isNotNull(), matches(F.col("text"), pattern, "term")).otherwise(F.array().cast(SPANS))
    return found.join(named, key == F.col("_key"), "left").withColumn(into, F.concat(into, extra)).drop("_key", "_terms")


def redact(docs: DataFrame, **thresholds) -> DataFrame:
    """``docs`` with every span generalised to its kind, such as <EMAIL>.

    Of overlapping spans the one that starts first, or else the longest, names
    the kind.
    """
    found = find_personal_data(docs, "_personal", **thresholds)
    ordered = F.array_sort(
        F.transform("_personal", lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("to"), s["kind"].alias("kind")))
    )
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def cut_group(done: Column, group: Column) -> Column:
        first = done["at"]
        last = F.greatest(first, F.array_max(F.transform(group, lambda s: -s["to"])))

        def cut_part(part: Column) -> Column:
            def cut(kept: Column, span: Column) -> Column:
                gap = F.substr(part, kept["at"] - first + 1, span["start"] - kept["at"])
                label = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
                return F.struct(
                    F.when(span["start"] >= kept["at"], F.concat(kept["out"], gap, label)).otherwise(kept["out"]).alias("out"),
                    F.greatest(kept["at"], -span["to"]).alias("at"),
                )

            return F.aggregate(group, F.struct(F.lit("").alias("out"), first.alias("at")), cut)

        cut_off = _let(F.substr("text", first + 1, last - first), cut_part)
        return _let(cut_off, lambda c: F.struct(F.concat(done["out"], c["out"]).alias("out"), c["at"].alias("at")))

    joined = F.aggregate(_groups(ordered), start, cut_group, lambda done: F.concat(done["out"], F.substr("text", done["at"] + 1)))
    return found.withColumn("text", F.when(F.size("_personal") > 0, joined).otherwise(F.col("text"))).drop("_personal")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: counts, and the place of each span."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs)
    counts = [F.size(_of_kind(F.col("personal"), kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base = F.filter("personal", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("personal")).alias("spans")
    )
