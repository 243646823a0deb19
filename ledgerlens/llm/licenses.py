"""Finding licence statements with ordered signature rules, all in Spark's own expressions.

One pass over a text finds which rules' keywords it has; only those rules' expressions then run.  Detections are
sorted by place, and one that lies inside a detection of the same or a higher priority is dropped.  The base phrases are never
dropped.  A null text counts as empty and has no words or detections.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.license_rules import SEPARATOR, WORD, rules

SPAN = "struct<label:string,priority:int,base:boolean,start:int,end:int>"


def rule_table() -> Column:
    """The rules as one constant array; as text they stay a single node of the plan."""
    fields = ("label", "keywords", "regex", "priority", "base")
    return F.from_json(F.lit(json.dumps([dict(zip(fields, rule, strict=True)) for rule in rules()])),
                       "array<struct<label:string,keywords:array<string>,regex:string,priority:int,base:boolean>>")


def matches(text: Column, rule: Column) -> Column:
    """All places of one rule, from the lengths of its matches and of the texts between them."""
    hits = F.transform(F.regexp_extract_all(text, rule["regex"], F.lit(0)), lambda m: F.length(m))
    gaps = F.transform(F.split(text, rule["regex"], -1), lambda s: F.length(s))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.coalesce(pair["hit"], F.lit(0))
        span = F.struct(rule["label"].alias("label"), rule["priority"].alias("priority"), rule["base"].alias("base"),
                        begin.alias("start"), end.alias("end")).cast(SPAN)
        return F.struct(end.alias("at"), F.when(pair["hit"].isNull(), state["spans"])
                        .otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    pairs = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    return F.aggregate(pairs, start, add, lambda state: state["spans"])


def outranked(spans: Column) -> Column:
    """Drop spans inside another one of the same or a higher priority.  ``reach`` has how far priorities 1, 2 and 3 up go."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("before"), (-s["priority"]).alias("rank"), s.alias("span"))))
    start = F.struct(F.array(F.lit(0), F.lit(0), F.lit(0)).alias("reach"), F.array().cast(f"array<{SPAN}>").alias("kept"))

    def add(state: Column, item: Column) -> Column:
        span = item["span"]
        free = (span["end"] > F.element_at(state["reach"], span["priority"])) | span["base"]
        return F.struct(
            F.transform(state["reach"], lambda end, k: F.when(k < span["priority"], F.greatest(end, span["end"]))
                        .otherwise(end)).alias("reach"),
            F.when(free, F.concat(state["kept"], F.array(span))).otherwise(state["kept"]).alias("kept"))

    return F.aggregate(order, start, add, lambda state: state["kept"])


def words(text: str = "text") -> Column:
    """The text's lower-cased words, perhaps with an empty one at either end."""
    return F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), f"{SEPARATOR}+")


def license_spans(text: str = "text", words_: Column | None = None) -> Column:
    """The licence statements of a text: ``label, priority, base, start, end``, in characters from 0."""
    whole = F.coalesce(F.col(text), F.lit(""))
    keywords = F.split(F.lit(" ".join(sorted({word for _, keywords, *_ in rules() for word in keywords}))), " ")
    found = F.array_intersect(words(text) if words_ is None else words_, keywords)
    # Wrapped in an array, the keywords are found once and not again for every rule.
    ready = F.transform(F.array(found), lambda known: F.filter(
        rule_table(), lambda rule: F.arrays_overlap(known, rule["keywords"])))[0]
    return outranked(F.flatten(F.transform(ready, lambda rule: matches(whole, rule))))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Every document's words, base phrases and licence labels; the score is its strongest rule's share of the top priority."""
    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    def word_at(place: Column) -> Column:
        return F.when(place.isNotNull(), F.regexp_count(F.substr("text", F.lit(1), place), F.lit(f"{WORD}+"))).cast("long")

    base = F.filter("spans", lambda s: s["base"])
    starts = F.transform(base, lambda s: s["start"])
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("words", words())
            .select("doc_id", "text", F.size(F.array_remove("words", "")).cast("long").alias("n_words"),
                    license_spans(words_=F.col("words")).alias("spans"))
            .select("doc_id", "n_words",
                    F.size(base).cast("long").alias("n_base"), word_at(F.array_min(starts)).alias("first_word"),
                    word_at(F.array_max(starts)).alias("last_word"), labels(base).alias("base_labels"),
                    labels(F.col("spans")).alias("labels"),
                    (F.coalesce(F.array_max(F.transform("spans", lambda s: s["priority"])), F.lit(0)) / 3).alias("score"),
                    "spans"))
