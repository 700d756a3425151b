"""Suggest reported names for names that match no report, to correct misspellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DISTANCE = 2


def folded(name: Column) -> Column:
    """A name without the white space around it, in lower case."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def name_parts(length: Column) -> Column:
    """Where a name of some length is cut into one part more than it may have errors."""
    n = MAX_DISTANCE + 1
    cuts = [F.floor(length * i / n).cast("int") for i in range(n + 1)]
    return F.array(*[F.struct(F.lit(i).alias("part"), cuts[i].alias("start"), (cuts[i + 1] - cuts[i]).alias("size")) for i in range(n)])


def similar_names(names: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of ``names(name)`` and ``texts(text)`` at most two edits apart: ``name, text, distance``.

    Of three parts of a name, two edits leave one as it is, moved by two places at most.
    So a text is looked up by its pieces at the places where such a part could stand,
    and only names that share one are compared.
    """
    names = names.withColumn("_name", folded(F.col("name")))
    size = F.char_length("_name")
    cut = names.select("name", "_name", size.alias("_length"), F.inline(name_parts(size)))
    cut = cut.select("name", "_name", "_length", "part", F.expr("substring(_name, start + 1, size)").alias("_piece"))
    texts = texts.withColumn("_text", folded(F.col("text")))
    near = F.sequence(F.greatest(F.char_length("_text") - MAX_DISTANCE, F.lit(0)), F.char_length("_text") + MAX_DISTANCE)
    held = texts.select("text", "_text", F.explode(near).alias("_length"))
    held = held.select("text", "_text", "_length", F.inline(name_parts(F.col("_length"))))
    moved = F.sequence(F.greatest(F.col("start") - MAX_DISTANCE, F.lit(0)), F.col("start") + MAX_DISTANCE)
    held = held.select("text", "_text", "_length", "part", "size", F.explode(moved).alias("_at"))
    held = held.select("text", "_text", "_length", "part", F.expr("substring(_text, _at + 1, size)").alias("_piece")).distinct()
    pairs = cut.join(held, ["_length", "part", "_piece"]).select("name", "text", "_name", "_text").distinct()
    return pairs.select("name", "text", F.levenshtein("_name", "_text").alias("distance")).where(F.col("distance") <= MAX_DISTANCE)


def suggest_names(names: DataFrame, reports: DataFrame) -> DataFrame:
    """For each of ``names(name)`` that is no report's commodity, the commodities most like it.

    ``suggestion`` is the text as reported, ``n_reports`` how many reports have it and
    ``distance`` the number of characters to insert, delete or replace, less outer white
    space and case. A name that nothing is like has one row without a suggestion.
    """
    texts = reports.where("commodity IS NOT NULL").groupBy(F.col("commodity").alias("text"))
    texts = texts.agg(F.count("*").alias("n_reports"))
    unmatched = names.where("name IS NOT NULL").distinct().join(texts, F.col("name") == F.col("text"), "left_anti")
    found = similar_names(unmatched, texts.select("text")).join(texts, "text")
    return unmatched.join(found, "name", "left").select(
        "name",
        F.col("text").alias("suggestion"),
        F.col("distance").cast("int").alias("distance"),
        F.coalesce("n_reports", F.lit(0)).cast("long").alias("n_reports"),
    )
