"""Question answering: retrieve, assemble context, build prompts, answer.

Questions are a table.  Retrieval is exact cosine top-k against the stored
vector table; context and prompts are built with native string functions;
the answering model is called once per question with hits, from executors,
and questions without hits get a fixed notice without a model call.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.config import checkpointed, ship_code
from courtside.models.calls import RequestBudget, call_with_retry
from courtside.models.embedding import HashingEmbedder, embed_texts
from courtside.operators.topk import bounded_top_k, probed_top_k, top_k_cosine

DEFAULT_TOP_K = 5
MAX_ANSWER_TOKENS = 1024
NO_HITS_NOTICE = "No embeddings found. Run `python cli.py embed` first."

# The analyst prompt: instruction, question, retrieved context, answer cue.
DEFAULT_TEMPLATE = (
    "You are a basketball data analyst. Answer the following question using\n"
    "only the context provided. Be concise and specific.\n\n"
    "Question: {question}\n\n"
    "Context:\n{context}\n\n"
    "Answer:"
)

HIT_COLUMNS = ("entity_type", "entity_id", "entity_name", "summary")
TIE_ORDER = ("entity_type", "entity_id", "summary", "embedded_at")


def question_table(questions: DataFrame) -> DataFrame:
    """(question_id, question, asked_at, k, question_vector) from landed questions."""
    return questions.select(
        F.col("QUESTION_ID").alias("question_id"), F.col("QUESTION").alias("question"),
        F.col("ASKED_AT").alias("asked_at"),
        F.coalesce(F.col("TOP_K"), F.lit(DEFAULT_TOP_K)).cast("long").alias("k"),
        F.col("QUESTION_EMBEDDING").alias("question_vector"))


def stored_table(stored: DataFrame) -> DataFrame:
    cols = {c.lower(): c for c in stored.columns}
    return stored.select(*[F.col(cols[c]).alias(c) for c in
                           ("entity_type", "entity_id", "entity_name", "summary", "embedding",
                            "embedded_at")])


def similarity_top_k(questions: DataFrame, stored: DataFrame, **block_options) -> DataFrame:
    """(question_id, rank, entity_type, entity_id, entity_name, summary, similarity)."""
    return top_k_cosine(questions, stored, query_id="question_id", query_vec="question_vector",
                        k="k", vector="embedding", keep=HIT_COLUMNS, order=TIE_ORDER,
                        **block_options)


def embed_missing_questions(questions: DataFrame, embedder=None, **embed_options) -> DataFrame:
    """Fill a NULL question vector with the embedder's vector of the question text."""
    embedder = embedder or HashingEmbedder()
    missing = questions.filter(F.col("question_vector").isNull() & F.col("question").isNotNull())
    vectors = embed_texts(missing, "question", embedder, **embed_options)
    joined = questions.join(vectors, questions["question"] == vectors["text"], "left")
    return joined.withColumn("question_vector", F.coalesce(F.col("question_vector"), F.col("embedding"))) \
        .drop("text", "embedding")


def hit_text() -> Column:
    return F.concat(F.col("entity_name"), F.lit(" ("), F.col("entity_type"), F.lit("):\n"), F.col("summary"))


def assemble_context(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """(question_id, hit_count, context): hits joined in rank order; NULL without hits.

    A question holds at most k hits, so its group stays small.
    """
    grouped = hits.groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), hit_text().alias("t")))).alias("_hits"))
    contexts = grouped.select("question_id", F.size("_hits").cast("long").alias("hit_count"),
                              F.array_join(F.transform("_hits", lambda h: h["t"]), "\n\n").alias("context"))
    return questions.select("question_id").join(contexts, "question_id", "left") \
        .withColumn("hit_count", F.coalesce(F.col("hit_count"), F.lit(0).cast("long")))


def fill_template(template: str, values: dict[str, Column]) -> Column:
    """The template with each ``{name}`` replaced by its column."""
    pieces = re.split(r"(\{[a-z_]+\})", template)
    parts = []
    for piece in pieces:
        name = piece[1:-1] if piece.startswith("{") and piece.endswith("}") else None
        if name in values:
            parts.append(values[name])
        elif piece:
            parts.append(F.lit(piece))
    return F.concat(*parts)


def build_prompts(questions: DataFrame, contexts: DataFrame, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """(question_id, prompt) for every question with a context."""
    joined = questions.select("question_id", "question").join(
        contexts.filter(F.col("context").isNotNull()), "question_id")
    prompt = fill_template(template, {"question": F.coalesce(F.col("question"), F.lit("")),
                                      "context": F.col("context")})
    return joined.select("question_id", prompt.alias("prompt"))


class TopHitAnswerer:
    """Offline stand-in answerer: replies with the best-ranked summary in the prompt."""

    model_id = "top-hit"

    def answer(self, prompt: str, max_tokens: int = MAX_ANSWER_TOKENS) -> str:
        context = prompt.split("Context:\n", 1)[-1].split("\n\nAnswer:", 1)[0]
        first = context.split("\n\n", 1)[0]
        body = first.split(":\n", 1)[-1]
        words = body.split(" ")
        return " ".join(words[:max_tokens])


def generate_answers(prompts: DataFrame, answerer=None, max_tokens: int = MAX_ANSWER_TOKENS,
                     tasks: int | None = None, requests_per_minute: int | None = None) -> DataFrame:
    """(question_id, answer): one model call per prompt, retried when throttled.

    ``requests_per_minute`` is the whole job's budget, split evenly between
    the tasks (so there are never more tasks than requests).
    """
    answerer = answerer or TopHitAnswerer()
    spark = prompts.sparkSession
    ship_code(spark)
    parallel = tasks or spark.sparkContext.defaultParallelism
    if requests_per_minute is not None:
        parallel = max(1, min(parallel, requests_per_minute))
    share = None if requests_per_minute is None else max(1, requests_per_minute // parallel)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        budget = None if share is None else RequestBudget(share)
        for frame in frames:
            answers = [call_with_retry(answerer.answer, p, max_tokens, budget=budget) for p in frame["prompt"]]
            yield pd.DataFrame({"question_id": frame["question_id"], "answer": answers})

    schema = T.StructType([T.StructField("question_id", T.LongType()),
                           T.StructField("answer", T.StringType())])
    return prompts.repartition(parallel, "question_id").mapInPandas(run, schema)


def answer_questions(questions: DataFrame, stored: DataFrame, embedder=None, answerer=None,
                     template: str = DEFAULT_TEMPLATE, **block_options) -> DataFrame:
    """(question_id, hit_count, prompt, answer) for every question."""
    # Checkpointed so question vectors from a paid model are computed once.
    asked = checkpointed(embed_missing_questions(question_table(questions), embedder))
    # Hits go into the prompts and into the answers; they are retrieved once.
    hits = checkpointed(similarity_top_k(asked, stored_table(stored), **block_options))
    return answer_from_hits(asked, hits, answerer, template)


def answer_from_hits(asked: DataFrame, hits: DataFrame, answerer=None, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """(question_id, hit_count, prompt, answer) for every question, given its retrieved rows."""
    contexts = assemble_context(asked, hits)
    prompts = build_prompts(asked, contexts, template)
    # Answers are paid model output: computed once, then reused.
    answers = checkpointed(generate_answers(prompts, answerer))
    out = contexts.select("question_id", "hit_count").join(prompts, "question_id", "left") \
        .join(answers, "question_id", "left")
    return out.select("question_id", "hit_count", "prompt",
                      F.when(F.col("prompt").isNull(), F.lit(NO_HITS_NOTICE))
                      .otherwise(F.col("answer")).alias("answer"))


def approx_similarity_top_k(questions: DataFrame, stored: DataFrame, **block_options) -> DataFrame:
    """Like ``similarity_top_k``, with candidates picked in single precision."""
    return similarity_top_k(questions, stored, precision=np.float32, **block_options)


def probed_similarity_top_k(questions: DataFrame, stored: DataFrame, clusters: int, probes: int,
                            **block_options) -> DataFrame:
    """Like ``similarity_top_k``, among the ``probes`` nearest of ``clusters`` clusters of stored rows."""
    return probed_top_k(questions, stored, query_id="question_id", query_vec="question_vector", k="k",
                        vector="embedding", keep=HIT_COLUMNS, order=TIE_ORDER, clusters=clusters,
                        probes=probes, **block_options)


def bounded_similarity_top_k(questions: DataFrame, stored: DataFrame, clusters: int, **block_options) -> DataFrame:
    """Like ``similarity_top_k``, passing over clusters of stored rows that cannot hold a hit."""
    return bounded_top_k(questions, stored, query_id="question_id", query_vec="question_vector", k="k",
                         vector="embedding", keep=HIT_COLUMNS, order=TIE_ORDER, clusters=clusters, **block_options)


VARIANT_HIT_COLUMNS = ("entity_type", "entity_id", "entity_variant", "entity_name", "summary")


def retrieve_for_texts(questions: DataFrame, vectors: DataFrame, embedder, **block_options) -> DataFrame:
    """Hits of questions embedded by the model that made ``vectors``, ranked by similarity at 6 decimal places.

    A question's own stored vector is not used: it may come from another model.
    """
    texts = embed_texts(questions, "question", embedder)
    asked = checkpointed(questions.join(texts, questions["question"] == texts["text"]).select(
        "question_id", "k", F.col("embedding").alias("question_vector")))
    return top_k_cosine(asked, vectors, query_id="question_id", query_vec="question_vector", k="k",
                        vector="embedding", keep=VARIANT_HIT_COLUMNS,
                        order=VARIANT_HIT_COLUMNS, places=6, **block_options)
