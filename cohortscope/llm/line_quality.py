"""Cleans texts line by line, then drops documents that lose too much.

A line fails if it is punctuated like a list or a fragment rather than a
sentence, if it looks like navigation (many short entries between separators)
or boilerplate, if it stutters (many words repeat the one before), or if symbols
take up too much of it.  Repeats of an earlier line fail too.
What is left is the cleaned text.  A document that loses more than a given
share of its characters this way was mostly such lines.

Boilerplate is known by some common phrases, and learned from the documents: a
short line that stands between many different neighbours is page furniture,
while lines of copied documents keep theirs.

The rules are expressions on the text column, so they run inside the scan's
stage without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.common import SPACE, WORD

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8  # words of a repeated passage

# Phrases that notices and page furniture consist of, in lower case.
BOILERPLATE = (
    "licensed under", "all rights reserved", "terms of service", "terms of use", "privacy policy", "cookie policy",
    "we use cookies", "accept cookies", "general public license", "creative commons", "click here to", "skip to content",
    "subscribe to our newsletter", "enable javascript", "lorem ipsum",
)
SEPARATORS = r"[|>»•·]"
MOST_SEPARATORS = 3  # per line; more of them, every few words, are navigation
SENTENCE_END = r"[.!?…:;。！？।؟][^\p{L}\p{N}]*$"
LIST_MARK = r"[,;、،]"
FRAGMENT_WORDS = 8  # a line with fewer words needs a closing mark; longer prose may lack one
NOTICE_CHARS = 200  # longer lines are never learned as boilerplate
MOST_STUTTER = 0.3  # of a line's words
MOST_SYMBOL_SHARE = 0.1  # of a line's characters other than white space


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words inside passages of ``window`` words that occur more than once in ``words``.

    Passages are compared by a 64-bit hash.  They are sorted by it, so the
    effort does not grow with the square of the text.
    """
    def covered(places: Column) -> Column:
        # Each repeated passage adds the words up to the start of the next one, at most a whole window.
        steps = F.zip_with(places, F.slice(places, 2, F.size(places)), lambda a, b: F.coalesce(F.least(b - a, F.lit(window)), F.lit(window)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def repeats(sorted_hashes: Column) -> Column:
        same = lambda x, i: F.get(sorted_hashes, i)["h"].eqNullSafe(x["h"])
        twice = F.filter(sorted_hashes, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return bind(F.array_sort(F.transform(twice, lambda x: x["at"])), covered)

    def count(hashes: Column) -> Column:
        numbered = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bind(F.sort_array(numbered), repeats)
        )

    starts = F.sequence(F.lit(1), F.size(words) - (window - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, F.lit(window))))
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(bind(hashes, count))


def first_lines(lines: Column) -> Column:
    """``lines`` without those equal to an earlier one that has a word; blank lines stay."""
    worded = F.filter(lines, lambda line: line.rlike(WORD))
    return F.array_distinct(worded)


def recurring_notices(docs: DataFrame, text_col: str = "text", least_share: float = 0.001, least_places: int = 20) -> list[int]:
    """Hashes of short lines that occur between many different neighbours.

    A line needs ``least_places`` different pairs of neighbours, and that many
    per document as ``least_share`` says.  A document has a limited number of
    lines, so at most its average divided by that share can qualify: a short list.
    """
    lines = F.filter(F.split(F.col(text_col), "\n"), lambda line: line.rlike(WORD))
    near = lambda lines: F.transform(lines, lambda line, i: F.struct(
        F.xxhash64(F.btrim(line)).alias("line"), F.length(line).alias("chars"),
        F.xxhash64(F.get(lines, i - 1), F.get(lines, i + 1)).alias("place"),
    ))
    places = docs.select(F.inline(bind(lines, near))).where(F.col("chars") <= NOTICE_CHARS).groupBy("line").agg(
        F.approx_count_distinct("place").alias("places")
    ).where(F.col("places") >= least_places)
    least = least_share * docs.count()
    return [row["line"] for row in places.where(F.col("places") >= least).select("line").collect()]


def line_fails(line: Column, notices: list[int] | None = None) -> Column:
    """Whether a line is a list, a fragment, navigation, boilerplate (``notices`` among it), stutter or full of symbols."""
    solid = F.length(F.regexp_replace(line, SPACE, ""))
    separators = F.regexp_count(line, F.lit(SEPARATORS))
    navigation = (separators > MOST_SEPARATORS) & (F.regexp_count(line, F.lit(WORD)) < 4 * separators)
    lower = F.lower(line)
    notice = F.xxhash64(F.btrim(line)).isin(notices) if notices else F.lit(False)
    for phrase in BOILERPLATE:
        notice = notice | lower.contains(phrase)
    symbols = F.regexp_count(line, F.lit(SYMBOLS)) > solid * MOST_SYMBOL_SHARE
    listed = F.regexp_count(line, F.lit(LIST_MARK))
    stutter_or_list = bind(
        words_of(line),
        lambda words: (F.size(F.filter(words, lambda w, i: F.get(words, i - 1).eqNullSafe(w))) > F.size(words) * MOST_STUTTER)
        | (~line.rlike(SENTENCE_END) & ((F.size(words) < FRAGMENT_WORDS) | (3 * listed >= F.size(words)))),
    )
    return navigation | notice | symbols | stutter_or_list


def measure_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_lost: float = 0.5,
    fewest_words: int = 20, most_repeated: float = 0.3, notices: list[int] | None = None,
) -> DataFrame:
    """Counts, cleaned text and verdict for every row of ``docs``.

    ``notices`` are the lines that :func:`recurring_notices` found to be boilerplate.

    Columns: ``id_col``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that repeat an earlier
    line), ``n_repeat_words`` (words in eight-word passages found more than
    once), ``base_failed`` (fewer than ``fewest_words`` words, or more than
    ``most_repeated`` of them repeated), ``clean_text`` (the lines that stay),
    ``lost_share`` (of the characters in words) and ``kept``.

    NULL, empty and blank texts have no words and fail.  Repeated rows and NULL
    ids pass like any other; further columns are ignored.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    sized = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).select(
        "_id", "_text", words_of(F.col("_text")).alias("_words"), F.split(text, "\n").alias("_lines")
    )
    solid = lambda value: F.length(F.regexp_replace(value, SPACE, ""))
    measured = sized.select(
        "_id", F.size("_words").cast("long").alias("n_words"),
        solid(text).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size(F.filter("_lines", lambda line: line.rlike(WORD))).alias("_worded"),
        first_lines(F.col("_lines")).alias("_first"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
    )
    cleaned = measured.withColumn(
        "clean_text", F.array_join(F.filter("_first", lambda line: ~line_fails(line, notices)), "\n")
    )
    lost = F.when(F.col("word_chars") > 0, 1 - solid(F.col("clean_text")) / F.col("word_chars")).otherwise(F.lit(0.0))
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > round(100 * most_repeated) * F.col("n_words"))
    return cleaned.select(
        F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols",
        (F.col("_worded") - F.size("_first")).cast("long").alias("n_dup_lines"), "n_repeat_words",
        failed.alias("base_failed"), "clean_text", lost.alias("lost_share"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= most_lost))
