"""Reference SQL (DuckDB dialect) for retrieval, context and prompts.

Brute force: every question is scored against every stored row.
"""

from __future__ import annotations

from courtside.plans.answering import DEFAULT_TOP_K

SIMILARITY_TOP_K_SQL = f"""
with q as (
  select QUESTION_ID as question_id, coalesce(TOP_K, {DEFAULT_TOP_K}) as k,
    QUESTION_EMBEDDING::double[] as qv, sqrt(list_dot_product(QUESTION_EMBEDDING::double[],
    QUESTION_EMBEDDING::double[])) as nq
  from questions where QUESTION_EMBEDDING is not null),
s as (
  select ENTITY_TYPE, ENTITY_ID, ENTITY_NAME, SUMMARY, EMBEDDED_AT, EMBEDDING::double[] as v,
    sqrt(list_dot_product(EMBEDDING::double[], EMBEDDING::double[])) as nv
  from entity_vectors),
scored as (
  select question_id, k, ENTITY_TYPE, ENTITY_ID, ENTITY_NAME, SUMMARY, EMBEDDED_AT,
    list_dot_product(qv, v) / (nq * nv) as similarity
  from q, s where nq > 0 and nv > 0)
select question_id, rank, ENTITY_TYPE as entity_type, ENTITY_ID as entity_id,
  ENTITY_NAME as entity_name, SUMMARY as summary, similarity
from (select *, row_number() over (partition by question_id order by similarity desc, ENTITY_TYPE,
        ENTITY_ID, SUMMARY, EMBEDDED_AT)::bigint as rank from scored) r
where rank <= k
"""

ASSEMBLE_CONTEXT_SQL = f"""
select q.QUESTION_ID as question_id, c.context from questions q left join (
  select question_id, string_agg(entity_name || ' (' || entity_type || '):' || chr(10) || summary,
    chr(10) || chr(10) order by rank) as context
  from ({SIMILARITY_TOP_K_SQL}) h group by question_id) c on c.question_id = q.QUESTION_ID
"""

BUILD_PROMPTS_SQL = f"""
select q.QUESTION_ID as question_id,
  'You are a basketball data analyst. Answer the following question using' || chr(10) ||
  'only the context provided. Be concise and specific.' || chr(10) || chr(10) ||
  'Question: ' || coalesce(q.QUESTION, '') || chr(10) || chr(10) || 'Context:' || chr(10) ||
  c.context || chr(10) || chr(10) || 'Answer:' as prompt
from questions q join ({ASSEMBLE_CONTEXT_SQL}) c on c.question_id = q.QUESTION_ID
where c.context is not null
"""

COSINE_SIMILARITY_SQL = """
select c.MODEL_ID as model_id, e.ENTITY_TYPE as entity_type, e.ENTITY_ID as entity_id,
  c.CACHED_AT as cached_at, e.EMBEDDED_AT as embedded_at,
  case when sqrt(list_dot_product(c.EMBEDDING::double[], c.EMBEDDING::double[])) = 0
         or sqrt(list_dot_product(e.EMBEDDING::double[], e.EMBEDDING::double[])) = 0 then null
       else list_dot_product(c.EMBEDDING::double[], e.EMBEDDING::double[])
         / (sqrt(list_dot_product(c.EMBEDDING::double[], c.EMBEDDING::double[]))
            * sqrt(list_dot_product(e.EMBEDDING::double[], e.EMBEDDING::double[]))) end as cosine
from summary_cache c join entity_vectors e on c.SUMMARY = e.SUMMARY
"""
