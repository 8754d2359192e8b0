"""Finds personal data by fixed formats and by the contexts it tends to stand in.

E-mail and IP addresses, payment cards and phone numbers have formats of their
own.  Other identifiers (customer numbers, account names) do not, but they are
introduced by the same words.  So the entities found by format are seeds:

1. The words in front of a seed form a lexical pattern ("card number", "mail").
   What stands in a list shares the pattern of the first.
2. Patterns and the identifiers that follow them form a graph.  A pattern is as
   credible as its identifiers are on average, an identifier as its best
   pattern; a few rounds spread the seeds' credit over the graph.
3. What follows a highly credible pattern is taken for personal data as well.

All steps are expressions and aggregations.  The texts are read once; only
spans and the few words before each identifier go further.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.common import SPACE, free_name, stored

LOCAL = r"[A-Za-z0-9._%+-]"
# \G or a look-behind starts a match only where a run of its characters starts, which finds the
# same matches without trying every character of a long run.
RUN = r"(?:\G|(?<!{0})){0}++"


@dataclass(frozen=True)
class Format:
    """A pattern, a cheaper one that texts without a match fail, and a test for matches."""

    kind: str
    pattern: str
    hint: str
    valid: object = None


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _card(found: Column) -> Column:
    return F.length(_digits(found)).between(14, 19) & F.call_function("luhn_check", _digits(found))


def _ip(found: Column) -> Column:
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return found.rlike(rf"^{part}(?:\.{part}){{3}}$")


FORMATS = (
    Format("email", RUN.format(LOCAL) + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", r"@[A-Za-z0-9-]++\."),
    Format("ip", RUN.format("[0-9]") + r"\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", _ip),
    Format("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){13}", _card),
    Format("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda found: F.length(_digits(found)).between(10, 15)),
)
DISCOVERED = "identifier"
KINDS = (*[f.kind for f in FORMATS], DISCOVERED)

# Letters, digits and signs of one word with at least four digits.
IDENTIFIER = (
    rf"(?<!{LOCAL}|@)(?=(?:[A-Za-z@._%+-]*+[0-9]){{4}})[A-Za-z0-9@._%+-]{{6,64}}(?!{LOCAL}|@)"
)
BEFORE = r"(?:([^\s]{1,30})\s+)?([^\s]{1,30})\s*[\"'(]?\z"  # the two words in front, or the only one
BEFORE_CHARS = 70  # after runs of white space have become one blank
NUMBERED = r"[^\s0-9@]*+[0-9@][^\s]*+"  # words that differ from text to text; "#" stands for them in patterns
SIGN = r"[\s,;/&|\"'()\[\]*•·、，-]"
# What parts the members of a list: signs and at most one conjunction.
LINK = rf"(?i)(?<!{SIGN})(?:{SIGN}++(?:and|or|und|oder|et|ou|y|o)(?={SIGN}))?{SIGN}*+\z"
ROUNDS = 3


def _spans(text: Column, pattern: str, hint: str, valid, span) -> Column:
    """``span(start, end, match, text before it, start of the link before it)`` of every valid match, in order.

    The text is cut at the matches; adding up the lengths of the pieces gives
    their places in characters.  The text before a match reaches back over
    earlier matches.
    """
    pairs = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)).alias("found")
    )
    last = lambda value: F.right(value, F.lit(BEFORE_CHARS))
    pieces = F.transform(pairs, lambda pair: F.struct(
        F.length(pair["gap"]).alias("length"), pair["found"].alias("found"),
        F.when(pair["found"].isNotNull(), last(F.regexp_replace(pair["gap"], SPACE, " "))).alias("near"),
        F.when(pair["found"].isNotNull(), F.length(F.regexp_extract(pair["gap"], LINK, 0))).alias("link"),
    ))
    none = F.filter(F.array(span(F.lit(0), F.lit(0), F.lit(""), F.lit(""), F.lit(0))), lambda _: F.lit(False))

    def step(state: Column, piece: Column) -> Column:
        found = piece["found"]
        start = state["at"] + piece["length"]
        end = start + F.coalesce(F.length(found), F.lit(0))
        ok = found.isNotNull() & (F.lit(True) if valid is None else valid(found))
        near = F.concat(state["near"], piece["near"])
        added = F.concat(state["spans"], F.array(span(start, end, found, last(near), start - piece["link"])))
        return F.struct(
            end.alias("at"), last(F.concat(near, found)).alias("near"),
            F.when(ok, added).otherwise(state["spans"]).alias("spans"),
        )

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("near"), none.alias("spans"))
    return F.when(text.rlike(hint), F.aggregate(pieces, first, step, lambda state: state["spans"])).otherwise(none)


def _ordered(spans: Column) -> Column:
    return F.array_sort(spans)


def _place(kind_no: int):
    """A match with its place, kind, the two words in front of it in lower case and the start of the link before it."""
    def span(start: Column, end: Column, found: Column, near: Column, link: Column) -> Column:
        before = F.ltrim(F.concat_ws(" ", F.regexp_extract(near, BEFORE, 1), F.regexp_extract(near, BEFORE, 2)))
        return F.struct(
            start.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"),
            found.alias("identifier"), F.regexp_replace(F.lower(before), NUMBERED, "#").alias("pattern"), link.alias("link"),
        )

    return span


def _base_places(text: Column) -> Column:
    """What the formats find, ordered by start and kind."""
    found = [_spans(text, f.pattern, f.hint, f.valid, _place(number)) for number, f in enumerate(FORMATS)]
    return _ordered(F.concat(*found))


def _identifiers(text: Column) -> Column:
    """Every identifier-like word, in order."""
    return _spans(text, IDENTIFIER, r"[0-9]", None, _place(len(FORMATS)))


def _graph_places(base: Column, seen: Column) -> Column:
    """The seeds in ``base`` and the identifiers in ``seen`` that touch none of them, in order.

    A place that only a link parts from the one before takes over its pattern.
    Of seeds that overlap, the first counts.
    """
    touches = lambda one, other: (one["start"] < other["end"]) & (other["start"] < one["end"])
    places = _ordered(F.concat(base, F.filter(seen, lambda place: ~F.exists(base, lambda b: touches(b, place)))))

    def step(state: Column, place: Column) -> Column:
        pattern = F.when(place["link"] <= state["at"], state["pattern"]).otherwise(place["pattern"])
        added = F.concat(state["places"], F.array(place.withField("pattern", pattern)))
        fresh = place["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], place["end"]).alias("at"),
            F.when(fresh, pattern).otherwise(state["pattern"]).alias("pattern"),
            F.when(fresh, added).otherwise(state["places"]).alias("places"),
        )

    none = F.filter(base, lambda _: F.lit(False))
    first = F.struct(F.lit(-1).alias("at"), F.lit("").alias("pattern"), none.alias("places"))
    return F.aggregate(places, first, step, lambda state: state["places"])


def credible_patterns(seen: DataFrame, least_credit: float, least_seeds: int) -> DataFrame:
    """Patterns whose identifiers are personal data with a credit of at least ``least_credit``.

    ``seen`` has a row for every place: ``pattern``, ``identifier`` and ``seed``
    (1 where a format was recognised).  A pattern also needs ``least_seeds``
    different seeds, so that copies of one text prove nothing.

    Credits are stored before they are joined to the graph, so that Spark can
    split a pattern or identifier that holds much of it.
    """
    edges = stored(seen.groupBy("pattern", "identifier").agg(F.max("seed").alias("seed")), "pattern-graph")
    credit = stored(edges.groupBy("identifier").agg(F.max("seed").cast("double").alias("credit")), "identifier-credit")
    scored = None
    for _ in range(ROUNDS):
        scored = stored(
            edges.join(credit, "identifier").groupBy("pattern").agg(F.avg("credit").alias("credit"), F.sum("seed").alias("seeds")),
            "pattern-credit",
        )
        credit = stored(
            edges.join(scored.select("pattern", F.col("credit").alias("from_pattern")), "pattern").groupBy("identifier")
            .agg(F.greatest(F.max(F.col("seed").cast("double")), F.max("from_pattern")).alias("credit")),
            "identifier-credit",
        )
    return scored.where((F.col("credit") >= least_credit) & (F.col("seeds") >= least_seeds)).select("pattern")


def personal_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_credit: float = 0.6, least_seeds: int = 5
) -> DataFrame:
    """``(id, text_hash, base, spans)`` for every row of ``docs``.

    Both arrays hold ``(start, kind_no, end)`` in characters, ends exclusive,
    ordered by start and kind.  ``base`` has what the formats find; ``spans``
    adds the identifiers that credible patterns introduce and no base span
    touches.  ``text_hash`` tells rows with the same id apart.

    NULL and empty texts have no spans.  Repeated rows have the same spans.
    Other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    read = stored(
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).select(
            "_id", F.xxhash64("_text").alias("text_hash"), _base_places(text).alias("known"), _identifiers(text).alias("seen")
        ),
        "spans",
    )
    places = read.select("_id", "text_hash", F.inline(_graph_places(F.col("known"), F.col("seen")))).where(
        F.col("pattern") != ""
    ).withColumn("seed", (F.col("kind_no") < len(FORMATS)).cast("int"))
    found = read.select(
        "_id", "text_hash", F.transform("known", lambda p: F.struct(p["start"], p["kind_no"], p["end"])).alias("base")
    )
    patterns = credible_patterns(places, least_credit, least_seeds)
    added = (
        places.where("seed = 0").join(patterns, "pattern", "left_semi")
        .groupBy(F.col("_id").alias("_added_id"), F.col("text_hash").alias("_added_hash"))
        .agg(F.collect_set(F.struct("start", "kind_no", "end")).alias("added"))
    )
    same = found["_id"].eqNullSafe(added["_added_id"]) & (found["text_hash"] == added["_added_hash"])
    spans = F.when(F.col("added").isNull(), F.col("base")).otherwise(_ordered(F.concat("base", "added")))
    return found.join(added, same, "left").select(F.col("_id").alias(id_col), "text_hash", "base", spans.alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in capitals, as in ``<EMAIL>``; overlapping spans become one."""
    kinds = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], F.array(kept, F.get(kinds, span["kind_no"])))).otherwise(state["out"]).alias("out"),
        )

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    finish = lambda state: F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, first, step, finish)).otherwise(text)


def without_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with all personal data in the text masked; other columns and the number of rows unchanged."""
    name = free_name(docs, "_spans")
    found = (
        personal_spans(docs, id_col, text_col, **options).where(F.size("spans") > 0)
        .select(F.col(id_col).alias("_found_id"), F.col("text_hash").alias("_found_hash"), F.col("spans").alias(name))
        .dropDuplicates(["_found_id", "_found_hash"])
    )
    same = docs[id_col].eqNullSafe(found["_found_id"]) & (F.xxhash64(docs[text_col]) == found["_found_hash"])
    clean = F.when(found[name].isNull(), docs[text_col]).otherwise(masked(docs[text_col], found[name]))
    return docs.join(found, same, "left").select(*[clean.alias(c) if c == text_col else docs[c] for c in docs.columns])
