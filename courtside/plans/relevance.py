"""Is retrieval about what was asked?  Compare the names in a question with its hits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.text import MISSING


def plain_words(text: Column) -> Column:
    """Lower-case words of letters and digits, joined by single spaces; accents count."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _sequences(n: int) -> Column:
    """All runs of ``n`` neighbouring ``words``, each joined by spaces."""
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - (n - 1)),
                       lambda at: F.array_join(F.slice("words", at, n), " "))
    return F.when(F.size("words") >= n, runs).otherwise(F.array().cast("array<string>"))


def named_entities(questions: DataFrame, entities: DataFrame) -> DataFrame:
    """Distinct ``question_id, entity_type, entity_id`` of the entities whose name a question holds as whole words.

    Questions are cut into word sequences as long as the names are, which then
    meet the names in an equality join.
    """
    names = (entities.filter(F.col("entity_name") != MISSING)
             .select("entity_type", "entity_id", plain_words(F.col("entity_name")).alias("name"))
             .filter(F.col("name") != "").distinct())
    # One number for each length a name has, bounded by the longest name.
    lengths = sorted(r[0] for r in names.select(F.size(F.split("name", " "))).distinct().collect())
    asked = questions.select("question_id", F.split(plain_words(F.col("question")), " ").alias("words"))
    held = [_sequences(n) for n in lengths]
    phrases = asked.select("question_id", F.explode(F.array_distinct(
        F.concat(*held) if held else F.array().cast("array<string>"))).alias("name"))
    return phrases.join(names, "name").select("question_id", "entity_type", "entity_id").distinct()


def retrieval_relevance(questions: DataFrame, entities: DataFrame, hits: DataFrame) -> DataFrame:
    """``question_id, named, found, first_rank`` for every question that names an entity.

    ``named`` counts the entities it names, ``found`` those among its hits, and
    ``first_rank`` is the best rank of such a hit.
    """
    ranks = hits.groupBy("question_id", "entity_type", "entity_id").agg(F.min("rank").alias("rank"))
    return (named_entities(questions, entities).join(ranks, ["question_id", "entity_type", "entity_id"], "left")
            .groupBy("question_id").agg(F.count(F.lit(1)).alias("named"), F.count("rank").alias("found"),
                                        F.min("rank").alias("first_rank")))
