"""Secrets in texts, with weak candidates confirmed by what stands near them.

Some patterns are telling on their own.  Others (a login name, a short
password setting, an address) are common in harmless text; they count only when
the complementary part of a credential stands within the same scope, a stretch
of text of fixed length.  An interval join finds those neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.columns import let, text_key
from tallyspark.session import write_table

# kind: pattern, group whose length counts, least length
STRONG = {
    "assign": (
        r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
        r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 3, 6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 3, 20),
    "hex": (r"([0-9a-f]{24,})", 3, 24),
}
# kind: pattern, role in a credential.  Names may follow an underscore and a key an equals sign, as in DB_USER=... lines.
WEAK = {
    "login": (r"""(?i:(?:\b|(?<=_))(?:user|username|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9@._-]{3,})""", "who"),
    "pass": (r"""(?i:(?:\b|(?<=_))(?:pass|pwd|private_?key|auth)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=!$-]{6,})""", "secret"),
    "key40": (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])((?=[0-9a-z+/]*[A-Z])[A-Za-z0-9+/]{40})(?![A-Za-z0-9+/=])", "secret"),
    "endpoint": (r"""(?i:\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|jdbc:[a-z]+)://)([^\s"'<>]+)""", "where"),
}
_ROLES = {"assign": "secret", "access": "who", "hex": "secret"} | {k: role for k, (_, role) in WEAK.items()}
_SPAN = "array<struct<start:long,kind_no:int,end:long>>"
KINDS = [*STRONG, *WEAK]


def _spans(text: Column, kind: str) -> Column:
    """Start and end (code points, end exclusive) of all matches of one kind, left to right."""
    pattern, group, least = STRONG[kind] if kind in STRONG else (WEAK[kind][0], 3, 1)
    # The last match takes the rest of the text, so the text is passed only once.
    whole = f"(?s)(.*?)(?:({pattern})|\\z)"
    part = lambda g: F.regexp_extract_all(text, F.lit(whole), F.lit(g))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPAN).alias("found"))

    def add(state: Column, m: Column) -> Column:
        begin = state["at"] + F.length(m["gap"])
        end = (begin + F.length(m["match"])).cast("long")
        span = F.struct(begin.cast("long").alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), end.alias("end"))
        found = F.when(F.length(m["value"]) >= least, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    matches = F.arrays_zip(part(1).alias("gap"), part(2).alias("match"), part(group).alias("value"))
    return F.when(
        text.rlike(pattern), F.aggregate(matches, start, add, lambda state: state["found"])
    ).otherwise(F.array().cast(_SPAN))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind_no"]), s["start"], s["end"])), ","
    )


def scan_texts(docs: DataFrame, scope: int = 300) -> DataFrame:
    """All secrets of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``text_key`` (shared by equal texts), ``base`` (spans
    that are telling on their own) and ``spans`` (also weak ones whose
    complementary part begins within ``scope`` characters: a secret needs a login
    or an address, a login needs a secret, an address one that is named as such or
    looks like a key, not a bare hash).  No part confirms another one that it
    overlaps.  Null texts count as empty and have no
    spans; repeated and null ids keep a row each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = write_table(
        docs.select(
            "doc_id", text_key(F.col("text")).alias("text_key"),
            F.concat(*[_spans(text, k) for k in STRONG]).alias("base"),
            F.concat(*[_spans(text, k) for k in WEAK]).alias("weak"),
        ),
        "credential_parts",
    )
    texts = found.where(F.size("weak") > 0).dropDuplicates(["text_key"])
    roles = F.array(*[F.lit(_ROLES[k]) for k in KINDS])
    parts = texts.select("text_key", F.explode(F.concat("base", "weak")).alias("part")).select(
        "text_key", F.col("part.start").alias("at"), F.col("part.end").alias("upto"),
        (F.get(roles, F.col("part.kind_no")) == "secret").alias("is_secret"),
        (F.col("part.kind_no") == KINDS.index("hex")).alias("bare"),
        F.floor(F.col("part.start") / scope).alias("cell"),
    )
    weak = texts.select("text_key", F.explode("weak").alias("span")).select(
        "text_key", "span", (F.get(roles, F.col("span.kind_no")) == "secret").alias("weak_secret"),
        F.explode(let(F.floor(F.col("span.start") / scope), lambda c: F.array(c - 1, c, c + 1))).alias("cell"),
    )
    linked = weak.alias("w").join(
        parts.alias("p"),
        (F.col("w.text_key") == F.col("p.text_key")) & (F.col("w.cell") == F.col("p.cell"))
        & (F.col("weak_secret") != F.col("is_secret")) & (F.abs(F.col("span.start") - F.col("at")) <= scope)
        & ~(F.col("bare") & (F.col("span.kind_no") == KINDS.index("endpoint")))
        & ((F.col("upto") <= F.col("span.start")) | (F.col("at") >= F.col("span.end"))),
        "left_semi",
    )
    added = linked.groupBy("text_key").agg(F.collect_set("span").alias("added"))
    return found.join(added, "text_key", "left").select(
        "doc_id", "text_key", "base",
        F.concat("base", F.coalesce("added", F.array().cast(_SPAN))).alias("spans"),
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts per telling kind and the listed spans of every document."""
    count = lambda k: F.size(F.filter("base", lambda s: s["kind_no"] == KINDS.index(k))).cast("long").alias(f"n_{k}")
    return scan_texts(docs).select(
        "doc_id", *[count(k) for k in STRONG], F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; other columns and texts stay as they are."""
    found = scan_texts(docs).where(F.size("spans") > 0).select(
        F.col("text_key").alias("_text_key"), F.col("spans").alias("_spans")
    ).dropDuplicates(["_text_key"])
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("upto"))

    def between(first: Column, end: Column) -> Column:
        return F.substr(F.col("text"), (first + 1).cast("int"), F.greatest(end - first, F.lit(0)).cast("int"))

    def cut(state: Column, s: Column) -> Column:
        # Spans may overlap or hold one another; the text goes on behind the one that ends last.
        return F.struct(
            F.concat(state["text"], between(state["upto"], s["start"]), F.lit(mark)).alias("text"),
            F.greatest(state["upto"], s["end"]).alias("upto"),
        )

    clean = F.aggregate(
        F.sort_array("_spans"), start, cut,
        lambda state: F.concat(state["text"], between(state["upto"], F.length("text").cast("long"))),
    )
    return docs.withColumn("_text_key", text_key(F.col("text"))).join(found, "_text_key", "left").withColumn(
        "text", F.when(F.col("_spans").isNotNull(), clean).otherwise(F.col("text"))
    ).select(*docs.columns)
