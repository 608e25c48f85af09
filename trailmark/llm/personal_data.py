"""Finding and masking personal data, with Spark functions only.

Four patterns with checks find addresses, cards and phone numbers in their
usual forms. These finds seed a bootstrap that looks for unusual forms: the
two words before a find are a lexical pattern, and what else could be an
identifier after the same words, such as spaced groups of digits or an address
with "at" spelled out, is a candidate. Patterns are scored by the share of
trusted values among all they introduce, values by the patterns that introduce
them, and both are updated in turn. Candidates that end up above a limit are
finds too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.llm.tables import save_and_reread

# A match starts where a run of its first characters does, or where the last match ended; anywhere else cannot match.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
#: What can be an identifier in an unusual form: a token with five digits or more, groups of digits with
#: anything but letters between them, a token with a mark inside, and an address with "at" or "dot" as words.
CANDIDATES = {
    "digits": r"(?<![^ \t-\r])(?:[^ \t-\r0-9]*+[0-9]){5}[^ \t-\r]*+",
    "groups": r"(?<![^ \t-\r])[^\p{L}\p{N} \t-\r]{0,2}[0-9]++(?:[^\p{L}\p{N}\n\r]{1,3}[0-9]++)++",
    "marked": r"(?<![^ \t-\r])[\p{L}\p{N}_%+-]++[^\p{L}\p{N} \t-\r'’,;:!?/][^ \t-\r]*[\p{L}\p{N}]",
    "spelled": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++(?:[ \t]?[\[({<][ \t]?(?:at|@)[ \t]?[\])}>][ \t]?|[ \t](?:at|@)[ \t])[a-z0-9-]++"
    r"(?:(?:\.|[ \t]?[\[({<][ \t]?(?:dot|\.)[ \t]?[\])}>][ \t]?|[ \t]dot[ \t])[a-z0-9-]++)++",
}
CONTEXT = r"\p{L}++[^\p{L}]+\p{L}++[^\p{L}]*$"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


def matches(text: Column, pattern: str) -> Column:
    """Array of (gap, value, context) of each match: characters since the last match, its text, and the end of what comes before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(
        F.split(text, pattern, -1),
        lambda x: F.struct(F.char_length(x).alias("gap"), F.regexp_extract(F.substring(x, -80, 80), CONTEXT, 0).alias("context")),
    )
    rows = F.zip_with(found, gaps, lambda value, gap: F.struct(gap["gap"].alias("gap"), value.alias("value"), gap["context"].alias("context")))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.filter(rows, lambda x: x["value"].isNotNull()))


def valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    length = F.char_length(digits)
    return (
        F.when(kind == "ip", F.regexp_like(value, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$")))
        .when(kind == "card", length.between(16, 19) & F.when(length.between(16, 19), F.call_function("luhn_check", digits)).otherwise(F.lit(False)))
        .when(kind == "phone", length.between(8, 15))
        .otherwise(F.lit(True))
    )


def shaped_like(kind: Column, value: Column) -> Column:
    """Whether a candidate can be of a kind at all: an address has letters around a mark or a space, the others have digits."""
    digits = F.char_length(F.regexp_replace(value, "[^0-9]", ""))
    return F.when(kind == "email", F.regexp_like(value, F.lit(r"\p{L}.*[^\p{L}\p{N}].*\p{L}"))).otherwise(digits >= F.when(kind == "ip", 4).otherwise(5))


def mentions(rows: DataFrame) -> DataFrame:
    """(row, kind, start, end, value, context) of all valid finds, and of candidates that touch none, whose kind is null.

    Of candidates within one another only the longest is returned. `rows` has row and text. Positions count code points.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = PATTERNS | CANDIDATES
    scanned = rows.select("row", *(matches(text, pattern).alias(kind) for kind, pattern in patterns.items()))
    scanned = save_and_reread(scanned.where(" OR ".join(f"{kind} IS NOT NULL" for kind in patterns)), "matches")
    by_kind = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("found")) for kind in patterns))).alias("x")
    exploded = scanned.select("row", by_kind).select("row", "x.kind", F.posexplode("x.found").alias("at", "m"))
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("m.gap") + F.char_length("m.value")).over(so_far)
    placed = exploded.withColumn("end", end).select(
        "row", "kind", (F.col("end") - F.char_length("m.value")).alias("start"), "end", "m.value", "m.context"
    )
    placed = placed.where(valid(F.col("kind"), F.col("value"))).withColumn("kind", F.when(F.col("kind").isin(*KINDS), F.col("kind")))
    in_text = Window.partitionBy("row").orderBy("start", "end", F.col("kind").isNull())
    found_end, found_start = F.when(F.col("kind").isNotNull(), F.col("end")), F.when(F.col("kind").isNotNull(), F.col("start"))
    before = F.coalesce(F.max(found_end).over(in_text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.min(found_start).over(in_text.rowsBetween(1, Window.unboundedFollowing))
    free = (before <= F.col("start")) & F.coalesce(after >= F.col("end"), F.lit(True))
    context = F.trim(F.lower(F.regexp_replace("context", r"[^\p{L}]+", " ")))
    placed = placed.withColumn("free", free).where("kind IS NOT NULL OR free").drop("free")
    outer_first = Window.partitionBy("row", F.col("kind").isNull()).orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    within = F.col("kind").isNull() & F.coalesce(F.max("end").over(outer_first) >= F.col("end"), F.lit(False))
    return placed.withColumn("within", within).where("NOT within").drop("within").withColumn("context", context)


def induced(found: DataFrame, rounds: int, least: float, support: int) -> DataFrame:
    """(value, context, kind) of candidates that patterns vouch for.

    A pattern counts with `support` different trusted values at least, and
    passes its score on. A value takes the mean over the patterns that
    introduce it. Scores start at one for finds and zero for candidates.
    """
    graph = save_and_reread(found.where("context != ''").select("context", "value", "kind").distinct(), "pattern_graph")
    seeds = graph.where("kind IS NOT NULL").select("value", "kind").distinct().withColumn("trust", F.lit(1.0))
    links = graph.select("context", "value").distinct()
    trusted, patterns = seeds, None
    for _ in range(rounds):
        sizes = links.groupBy("context").agg(F.count("*").alias("size"))
        votes = links.join(trusted, "value").groupBy("context", "kind").agg(F.sum("trust").alias("votes"), F.count("*").alias("values"))
        patterns = votes.where(F.col("values") >= support).join(sizes, "context").select("context", "kind", (F.col("votes") / F.col("size")).alias("score"))
        patterns = save_and_reread(patterns, "patterns")
        open_values = graph.where("kind IS NULL").select("context", "value").join(seeds.select("value").distinct(), "value", "left_anti")
        degree = open_values.groupBy("value").agg(F.count("*").alias("degree"))
        scored = open_values.join(patterns, "context").where(shaped_like(F.col("kind"), F.col("value"))).groupBy("value", "kind").agg(F.sum("score").alias("score"))
        scored = scored.join(degree, "value").select("value", "kind", (F.col("score") / F.col("degree")).alias("trust"))
        trusted = save_and_reread(seeds.unionByName(scored.where(F.col("trust") >= least / 2)), "trusted")
    sure = trusted.where(F.col("trust") >= least).join(seeds.select("value").distinct(), "value", "left_anti")
    best = Window.partitionBy("value").orderBy(F.desc("trust"), "kind")
    return sure.withColumn("rank", F.row_number().over(best)).where("rank = 1").select("value", "kind")


def find_personal_data(docs: DataFrame, rounds: int = 3, least: float = 0.8, support: int = 5) -> DataFrame:
    """`docs` with `found`: an array of (kind, start, end, base), by kind in the order of KINDS and then by start.

    `base` tells finds of the four patterns from those the bootstrap adds. A
    null text holds nothing and gives an empty array. Needs text; a column
    named found is replaced. Repeated rows are searched alike.
    """
    rows = save_and_reread(docs.drop("found").withColumn("__row", F.monotonically_increasing_id()), "documents")
    found = save_and_reread(mentions(rows.select(F.col("__row").alias("row"), "text")), "mentions")
    known = found.where("kind IS NOT NULL").select("row", "kind", "start", "end", F.lit(True).alias("base"))
    new = found.where("kind IS NULL").drop("kind").join(induced(found, rounds, least, support), "value")
    spans = known.unionByName(new.select("row", "kind", "start", "end", F.lit(False).alias("base")))
    order = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    lists = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind", "base"))).alias("found"))
    plain = F.transform("found", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["base"].alias("base")))
    return (
        rows.join(lists.withColumnRenamed("row", "__row"), "__row", "left")
        .withColumn("found", F.when(F.col("found").isNull(), F.expr("filter(array(named_struct('kind', '', 'start', 0L, 'end', 0L, 'base', true)), x -> false)")).otherwise(plain))
        .drop("__row")
    )


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def mask_personal_data(docs: DataFrame, **limits: float) -> DataFrame:
    """`docs` with every find in `text` replaced by its kind in angle brackets; finds that overlap become one mark."""
    marked = find_personal_data(docs, **limits)
    ordered = F.sort_array(F.transform("found", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    marked = marked.withColumn("__spans", ordered).withColumn(
        "__reach", F.transform("__spans", lambda _, k: F.array_max(F.transform(F.slice("__spans", 1, k + 1), lambda x: x["end"])))
    )

    def piece(span: Column, k: Column) -> Column:
        reach = F.coalesce(F.get("__reach", k - 1), F.lit(0))
        gap = F.substring(F.col("text"), (reach + 1).cast("int"), F.greatest(span["start"] - reach, F.lit(0)).cast("int"))
        return F.when(span["start"] < reach, F.lit("")).otherwise(F.concat(gap, F.lit("<"), F.upper(span["kind"]), F.lit(">")))

    rest = F.substring(F.col("text"), (F.array_max("__reach") + 1).cast("int"), F.char_length("text"))
    text = F.when(F.size("__spans") == 0, F.col("text")).otherwise(F.concat(F.array_join(F.transform("__spans", piece), ""), rest))
    return marked.withColumn("text", text).select(*docs.columns)
