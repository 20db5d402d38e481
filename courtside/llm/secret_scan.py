"""Secrets in texts: fixed forms, and parts of credentials that only count together.

Assigned passwords and tokens, cloud access keys and long hexadecimal strings
are reported wherever they stand.  A user name, a long mixed string or a service
address says little by itself.  Such weak candidates are reported only if the
parts that would complete a credential stand in the same scope, which is
``SCOPE`` characters to either side: a secret for an identifier, an identifier
for a secret, and both for an address.

The parts meet in an interval join.  Texts are cut into stretches as long as a
scope.  The first and last part of a role in each of three neighbouring
stretches tell whether any lies in scope, so however many parts a text has, each
candidate meets three rows for a role.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import write_shared
from courtside.llm.spans import match_spans

LABEL_END = r"""["']?\x20*[:=]\x20*["']?"""
TOKEN = "[A-Za-z0-9+/_=-]"

# Each kind's pattern, the group that is measured, and its least length.  The
# look-behinds and possessive parts only keep matching linear in long tokens.
STRONG = {
    "assign": (rf"(?i:(password|passwd|secret|token|api_?key)){LABEL_END}([A-Za-z0-9+/_.=-]++)", 2, 8),
    "access": (r"AKIA[A-Z0-9]++", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}+", 0, 32),
}
WEAK = {
    "id": (rf"(?<![A-Za-z0-9])(?i:user(?:_?name|_?id)?|login|client_?id|account|access_?key_?id){LABEL_END}([A-Za-z0-9@._+-]++)", 1, 3),
    # Upper-case and lower-case letters and digits in one long token.
    "key": (rf"(?<!{TOKEN})(?={TOKEN}*[0-9])(?={TOKEN}*[a-z])(?={TOKEN}*[A-Z]){TOKEN}{{20,}}+", 0, 20),
    "endpoint": (r"""(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]*+://[^\s"'<>]++""", 0, 8),
}
ROLES = {"access": "identifier", "id": "identifier", "assign": "secret", "hex": "secret", "key": "secret"}
NEEDS = {"id": ["secret"], "key": ["identifier"], "endpoint": ["identifier", "secret"]}
SCOPE = 300

FOUND = "array<struct<start:int,place:int,kind:string,finish:int>>"


def _find(text: Column, kinds: dict[str, tuple[str, int, int]], first: int = 0) -> Column:
    """Matches of all ``kinds`` that are long enough, by start and then in the kinds' order."""
    found = []
    for place, (kind, (pattern, group, least)) in enumerate(kinds.items(), first):
        enough = F.filter(match_spans(text, pattern, group), lambda x: F.length(x["value"]) >= least)
        found.append(F.transform(enough, lambda x: F.struct(
            x["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), x["finish"].alias("finish"))))
    return F.array_sort(F.concat(*found).cast(FOUND))


def _linked(found: DataFrame) -> DataFrame:
    """Weak candidates whose scope holds what they need, for each row that has any: ``row_no, linked``."""
    parts = (found.where(F.size("weak") > 0)
             .select("row_no", F.explode(F.concat("strong", "weak")).alias("part")).select("row_no", "part.*")
             .withColumn("stretch", F.floor(F.col("start") / SCOPE)))
    role = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))[F.col("kind")]
    ends = (parts.withColumn("role", role).where("role IS NOT NULL").groupBy("row_no", "stretch", "role")
            .agg(F.min("start").alias("first"), F.max("start").alias("last"))
            .withColumn("stretch", F.explode(F.array(*(F.col("stretch") + step for step in (-1, 0, 1))))))
    in_scope = (F.abs(F.col("first") - F.col("start")) <= SCOPE) | (F.abs(F.col("last") - F.col("start")) <= SCOPE)
    met = (parts.where(F.col("kind").isin(*WEAK)).join(ends, ["row_no", "stretch"]).where(in_scope)
           .groupBy("row_no", "start", "place", "kind", "finish").agg(F.collect_set("role").alias("roles")))
    needs = F.create_map(*(x for kind, roles in NEEDS.items() for x in (F.lit(kind), F.array(*map(F.lit, roles)))))
    whole = met.where(F.size(F.array_except(needs[F.col("kind")], "roles")) == 0)
    return whole.groupBy("row_no").agg(F.array_sort(F.collect_list(F.struct("start", "place", "kind", "finish"))).alias("linked"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every text: ``doc_id, strong, linked``, both arrays of ``start, place, kind, finish``.

    One row per input row.  ``strong`` has what is a secret by its form,
    ``linked`` the weak candidates that stand beside their complement.  ``place``
    numbers the kinds; offsets count code points, with the end exclusive.
    Missing and empty texts have none; repeated rows and missing keys are kept.
    """
    body = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row_no"), body.alias("body"))
    inside = lambda x, others: F.exists(others, lambda o: (o["start"] < x["finish"]) & (x["start"] < o["finish"]))
    found = texts.select("doc_id", "row_no", _find(F.col("body"), STRONG).alias("strong"), _find(F.col("body"), WEAK, len(STRONG)).alias("weak"))
    # What a fixed form or an address covers is no candidate of its own.
    addresses = F.filter("weak", lambda x: x["kind"] == "endpoint")
    found = found.withColumn("weak", F.filter("weak", lambda x: ~inside(x, F.col("strong")) & (
        (x["kind"] == "endpoint") | ~inside(x, addresses))))
    found = write_shared(found, "secret-parts")  # the rows' numbers must not change any more
    none = F.array().cast(FOUND)
    return found.join(_linked(found), "row_no", "left").select("doc_id", "strong", F.coalesce("linked", none).alias("linked"))
