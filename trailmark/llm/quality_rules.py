"""Quality rules for documents, with Spark functions only.

Each document is measured once. Documents with too few words or too much
repetition fail at once. Lines are then counted across documents: a normalised
line that many different texts of one host hold is boilerplate, such as a
menu or a licence note. Boilerplate is removed, and a document that consists
of little else is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.llm.tables import save_and_reread

WHITE_SPACE = r"[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body mentions it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case and to the amount of white space; null if it has no word."""
    normal = F.trim(F.regexp_replace(F.lower(line), WHITE_SPACE, " "))
    return F.when(normal != "", F.xxhash64(normal))


def repeated_words(words: Column, window: int) -> Column:
    """How many words lie in a window of so many words that the same text holds twice or more."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))

        def same(rows: Column, row: Column, other: Column) -> Column:
            return F.coalesce(F.get(rows, other)["value"] == row["value"], F.lit(False))

        twice = let(placed, lambda rows: F.filter(rows, lambda row, k: same(rows, row, k - 1) | same(rows, row, k + 1)))
        starts = F.sort_array(F.transform(twice, lambda row: row["at"]))
        gaps = let(starts, lambda x: F.zip_with(x, F.slice(x, 2, F.size(x)), lambda a, b: F.coalesce(F.least(b - a, F.lit(window)), F.lit(window))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    count = F.size(words) - window + 1
    hashes = F.transform(F.sequence(F.lit(1), count), lambda at: F.xxhash64(F.slice(words, at, window)))
    return F.when(count < 2, 0).otherwise(
        let(hashes, lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), 0).otherwise(covered(x)))
    )


def measured(docs: DataFrame) -> DataFrame:
    """`docs` with MEASURES and, in columns that start with two underscores, what the line counts need."""
    text = F.coalesce("text", F.lit(""))
    split = docs.drop(*MEASURES).withColumns({"__words": words_of(text), "__lines": F.filter(lines_of(text), lambda x: x.rlike(r"[^ \t-\r]"))})
    return split.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.char_length(F.array_join("__words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "n_repeat_words": repeated_words(F.col("__words"), 8).cast("long"),
            "__lines": F.transform(
                "__lines", lambda x: F.struct(line_hash(x).alias("line"), F.char_length(x).alias("chars"))
            ),
            "__row": F.monotonically_increasing_id(),
        }
    ).drop("__words")


def boilerplate_lines(lines: DataFrame, max_documents: int) -> DataFrame:
    """(source, line) for lines that more than `max_documents` different texts of a source hold.

    `lines` has source, line and text_key. Lines are counted with all copies
    first, so that only frequent ones are shuffled with the texts they are in.
    """
    often = lines.groupBy("source", "line").agg(F.count("*").alias("times")).where(F.col("times") > max_documents)
    held = lines.join(often.drop("times"), ["source", "line"]).select("source", "line", "text_key").distinct()
    return held.groupBy("source", "line").agg(F.count("*").alias("texts")).where(F.col("texts") > max_documents).drop("texts")


def judge(docs: DataFrame, max_documents: int = 50, min_left: float = 0.2) -> DataFrame:
    """`docs` with MEASURES, base_failed, kept and boilerplate (hashes of the lines to remove).

    Needs text and source; of the other columns, those named like new ones are
    replaced. A document fails the base rules with fewer than 20 words, or with
    more than 30 % of its words in repeated windows of eight. It is kept if it
    passes them and at least `min_left` of its text remains without boilerplate.
    A null text has no words and fails; rows without a source form one group;
    repeated rows are judged alike. Texts with the same lines, but for case and
    white space, count as one document where lines are counted; slightly changed
    copies count as several. An empty table gives no rows.
    """
    rows = save_and_reread(measured(docs.drop("base_failed", "kept", "boilerplate")), "measured_documents")
    text_key = F.xxhash64(F.transform("__lines", lambda x: x["line"])).alias("text_key")
    lines = rows.select("__row", F.coalesce("source", F.lit("")).alias("source"), text_key, F.inline("__lines"))
    common = boilerplate_lines(lines, max_documents)
    found = lines.join(common, ["source", "line"]).groupBy("__row").agg(
        F.sum("chars").alias("__removed"), F.collect_set("line").alias("boilerplate")
    )
    total = F.aggregate("__lines", F.lit(0), lambda sum_, x: sum_ + x["chars"])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    left = total - F.coalesce("__removed", F.lit(0)) >= min_left * total
    judged = rows.join(found, "__row", "left").withColumns({"base_failed": failed, "kept": ~failed & left})
    return judged.drop("__row", "__lines", "__removed")


def apply_rules(docs: DataFrame, **limits: float) -> DataFrame:
    """The documents that `judge` keeps, with boilerplate lines taken out of the text and all other columns as they were."""
    others = F.struct(*(name for name in docs.columns if name != "text")).alias("__others")
    kept = judge(docs.select("text", "source", others), **limits).where("kept")
    lines = F.filter(lines_of(F.col("text")), lambda x: ~F.coalesce(F.array_contains("boilerplate", line_hash(x)), F.lit(False)))
    text = F.when(F.col("boilerplate").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    return kept.select(*(text.alias("text") if name == "text" else F.col("__others")[name].alias(name) for name in docs.columns))
