"""Recurring lines by their template, as in parsers of log files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receivo.functions.hot_keys import join_per_key
from receivo.llm.common import scratch, staged
from receivo.session import new_work_dir

FIELD = "<*>"
# A token with a digit. It is looked for at the start of a token only, so long ones take one pass.
_VARIABLE = r"(?<!\S)[^\s\d]*+\d\S*"
# Most lines have neither digits nor white space other than single blanks, and stay as they are.
_UNEVEN = r"[0-9\t\x0B\f\r]|  "
# Three stretches of this many tokens, in lines at least twice as long, tell edited copies of a line from new text.
STRETCH = 6
# A document has text of its own if at least one in so many of its tokens stands in lines found nowhere else.
OWN_SHARE = 20
# Of the documents with a line, at least one in so many has text of its own if the line is boilerplate.
SETTINGS_SHARE = 10


def _parsed(line: Column) -> Column:
    """The line with variable fields for tokens that hold a digit, and single spaces."""
    even = F.regexp_replace(F.regexp_replace(line, _VARIABLE, FIELD), r"\s+", " ")
    return F.trim(F.when(line.rlike(_UNEVEN), even).otherwise(line))


def _join_hashes(rows: DataFrame, per_key: DataFrame, key: str, n: str, name: str) -> DataFrame:
    """Inner join with one row per key, where keys are 64-bit hashes of which most rows have none.

    Each key sets one of 64 million bits, by its own first 26. These few megabytes
    are sent to the rows, so that hardly any without a partner is shuffled.
    """
    per_key = staged(per_key, name)
    word, bit = F.shiftright(key, 44), F.shiftright(key, 38).bitwiseAND(63).cast("int")
    bits = per_key.select(word.alias("word"), bit.alias("bit")).distinct()
    bits = bits.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    likely = rows.withColumn("word", word).join(F.broadcast(bits), "word").where(F.getbit("bits", bit) == 1)
    return join_per_key(likely.select(rows.columns), per_key, key, n, by_shuffle=True)


def _lines(docs: DataFrame, key: Column, text_col: str, depth: int) -> DataFrame:
    """Every document's different lines: hash, leaf of the tree, tokens, and hashes of three stretches of long ones.

    The tree has a level for the number of tokens and one for each of the first
    `depth` tokens, so all lines of a leaf agree in these.
    """
    different = F.array_distinct(F.transform(F.split(text_col, "\n"), lambda line: _parsed(line)))
    rows = docs.select(key.alias("doc"), F.explode(different).alias("parsed"))
    rows = rows.where("parsed != ''").withColumn("token", F.split("parsed", " "))
    n = F.size("token")
    stretch = lambda at: F.xxhash64(F.slice("token", at, F.lit(STRETCH)))
    middle = F.floor((n - STRETCH) / 2).cast("int") + 1
    long = F.array(stretch(F.lit(1)), stretch(middle), stretch(n - STRETCH + 1))
    return rows.select(
        "doc",
        F.xxhash64("parsed").alias("line"),
        F.xxhash64(n, F.slice("token", 1, depth)).alias("leaf"),
        n.alias("n"),
        "parsed",
        F.when(n >= 2 * STRETCH, long).otherwise(F.array().cast("array<bigint>")).alias("stretches"),
    )


def _templates(lines: DataFrame, least: int, depth: int) -> DataFrame:
    """The template of each different line in the leaves that at least `least` documents share: `line`, `template`.

    Below the leaf, a token that stands at its place in lines of `least`
    documents of the leaf is part of the template and any other is a variable
    field. If fields are half of these tokens or more, the line is its own template.
    """
    leaves = lines.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    rows = _join_hashes(lines.select("leaf", "line", "parsed"), leaves, "leaf", "n", "leaves")
    rows = staged(rows.groupBy("leaf", "line").agg(F.first("parsed").alias("parsed"), F.count("*").alias("docs")), "different_lines")
    below = F.slice(F.split("parsed", " "), depth + 1, F.greatest(F.size(F.split("parsed", " ")) - depth, F.lit(0)))
    tokens = rows.select("leaf", "line", "docs", F.posexplode(below).alias("at", "token")).withColumn("place", F.xxhash64("leaf", "at", "token"))
    fixed = tokens.groupBy("place").agg(F.sum("docs").alias("docs"), F.count("*").alias("n")).where(F.col("docs") >= least).select("place", "n")
    fixed = _join_hashes(tokens.select("place", "line"), fixed, "place", "n", "fixed_tokens")
    # The places' hashes have their position in them, so their order does not matter.
    fixed = fixed.groupBy("line").agg(F.count("*").alias("fixed"), F.xxhash64(F.array_sort(F.collect_list("place"))).alias("template"))
    rows = rows.select("leaf", "line", F.size(below).alias("below")).join(fixed, "line", "left")
    common = F.coalesce(F.col("fixed") * 2 > F.col("below"), F.lit(False))
    return rows.select("line", F.when(common, F.xxhash64("leaf", "template")).otherwise(F.col("line")).alias("template"))


def recurring_lines(lines: DataFrame, least: int, depth: int) -> DataFrame:
    """The lines whose template recurs across documents: `line`, and in `docs` the number of documents with it.

    A template recurs if it stands in at least `least` documents that have text
    of their own, and these are not a few among many copies. Documents without any
    are copies and near copies of one another: their text is for near-duplicate
    removal to settle, not boilerplate. A line is no own text if its template, or
    a stretch of it, stands in `least` documents.
    """
    known = staged(_templates(lines, least, depth), "line_templates")
    counts = lines.groupBy("line").agg(F.count("*").alias("docs"))
    known = staged(known.join(counts, "line"), "template_lines")
    common = known.groupBy("template").agg(F.sum("docs").alias("n")).where(F.col("n") >= least)
    common = known.join(common.select("template"), "template")

    stretches = lines.select("doc", "line", F.explode("stretches").alias("stretch"))
    seen = stretches.groupBy("stretch").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    edited = _join_hashes(stretches, seen, "stretch", "n", "stretches").select("doc", "line")
    placed = _join_hashes(lines.select("doc", "line"), common, "line", "docs", "common_lines")
    shared = placed.select("doc", "line").unionByName(edited).distinct()
    shared = shared.groupBy("doc", "line").agg(F.lit(1).alias("shared"))
    own = lines.select("doc", "line", "n").join(shared, ["doc", "line"], "left").groupBy("doc")
    own = own.agg((F.sum(F.when(F.col("shared").isNull(), F.col("n")).otherwise(0)) * OWN_SHARE >= F.sum("n")).alias("own"))

    settings = placed.join(own, "doc").groupBy("template").agg(F.count_if("own").alias("own"), F.count("*").alias("n"))
    settings = settings.where((F.col("own") >= least) & (F.col("own") * SETTINGS_SHARE >= F.col("n")))
    return common.join(settings.select("template"), "template").select("line", "docs")


def drop_recurring_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 3, depth: int = 4, count_col: str = "dropped_lines"
) -> DataFrame:
    """Remove the lines whose template recurs in at least `least` documents that are not copies.

    `least` does not follow the size of the corpus. Lines of one or two words also
    recur by chance; a larger `least` spares them. All rows and columns of `docs`
    stay; `text_col` loses the recurring lines and `count_col` (replaced if there is
    one) has their number. Blank lines stay, and so do null and empty texts.
    Repeated rows are copies.
    """
    columns = [c for c in docs.columns if c != count_col]
    # Texts that share a key by chance share lines to drop, which recur in any case.
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    path = new_work_dir(docs.sparkSession, "lines_to_drop")
    # The lines take more room than the texts, and only those to drop are read again.
    with scratch(docs.sparkSession):
        lines = staged(_lines(docs, key, text_col, depth), "lines")
        drops = _join_hashes(lines.select("doc", "line"), recurring_lines(lines, least, depth), "line", "docs", "recurring_lines")
        drops = drops.groupBy("doc").agg(F.collect_set("line").alias("drop"))
        drops.write.parquet(path)
    drops = docs.sparkSession.read.schema(drops.schema).parquet(path)

    # The input's columns travel in a struct, so that no name of theirs can clash.
    rows = docs.select(key.alias("doc"), F.struct(*columns).alias("row")).join(drops.hint("merge"), "doc", "left")
    text = F.col("row").getField(text_col)
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("drop", F.xxhash64(_parsed(line))))
    rows = rows.select("row", F.when(F.col("drop").isNotNull(), kept).alias("kept"))
    new = F.when(F.col("kept").isNotNull(), F.array_join("kept", "\n")).otherwise(text)
    lost = F.when(F.col("kept").isNotNull(), F.size(F.split(text, "\n")) - F.size("kept")).otherwise(0)
    rows = rows.select("row", new.alias("text"), lost.alias("lost"))
    every = [F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in columns]
    return rows.select(*every, F.col("lost").alias(count_col))
