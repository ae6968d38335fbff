"""Constraint checks as data: rule tags, duplicate current keys, orphans and
workflow state transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.operators._util import literal_rows


def validate(df: DataFrame, rules: dict[str, Column], out: str = "failed_rules") -> DataFrame:
    """Add ``out``: sorted names of the rules a row breaks. A rule whose test is
    null passes, as a SQL CHECK does. One pass, no join."""
    tags = [F.when(~rule, F.lit(name)) for name, rule in rules.items()]
    return df.withColumn(out, F.array_sort(F.array_compact(F.array(*tags))))


def duplicate_keys(df: DataFrame, keys, current_col: str = "is_current") -> DataFrame:
    """Keys with more than one current row, with their count."""
    return (df.filter(F.col(current_col)).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("current_rows"))
            .filter(F.col("current_rows") > 1))


def orphans(child: DataFrame, parent: DataFrame, child_cols, parent_cols) -> DataFrame:
    """Child rows whose non-null reference matches no parent row."""
    p = parent.select(*[F.col(c).alias(f"_p{i}") for i, c in enumerate(parent_cols)]).distinct()
    cond = None
    for i, c in enumerate(child_cols):
        e = child[c] == p[f"_p{i}"]
        cond = e if cond is None else cond & e
    not_null = None
    for c in child_cols:
        e = F.col(c).isNotNull()
        not_null = e if not_null is None else not_null & e
    return child.filter(not_null).join(p, cond, "left_anti")


def check_transitions(df: DataFrame, doc_cols, ts: str, status: str, states, edges,
                      workflow: str, key_sep: str = ":") -> DataFrame:
    """Flag unknown statuses and illegal steps in per-document status histories.

    Exact copies count once and consecutive equal statuses merge; a document's
    first status is not a step. The allowed edges are a tiny table (broadcast).
    """
    spark = df.sparkSession
    doc = (F.col(doc_cols[0]) if len(doc_cols) == 1
           else F.concat_ws(key_sep, *[F.col(c).cast("string") for c in doc_cols]))
    hist = df.select(doc.alias("document_key"), F.col(ts).alias("changed_at"),
                     F.col(status).alias("to_status")).dropDuplicates()
    hist = hist.filter(F.col("document_key").isNotNull())
    w = Window.partitionBy("document_key").orderBy("changed_at", "to_status")
    stepped = hist.withColumn("from_status", F.lag("to_status").over(w)).withColumn(
        "_first", F.lag(F.lit(1)).over(w).isNull())
    steps = stepped.filter(~F.col("_first") & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    allowed = literal_rows(spark, [(a, b) for a, bs in edges.items() for b in bs],
                           "_from string, _to string")
    known = F.col("to_status").isin(*states) & F.col("from_status").isin(*states)
    j = steps.join(F.broadcast(allowed), (steps["from_status"] == allowed["_from"])
                   & (steps["to_status"] == allowed["_to"]), "left")
    flagged = j.select(
        F.lit(workflow).alias("workflow"), "document_key", "changed_at", "from_status", "to_status",
        F.when(~F.coalesce(known, F.lit(False)), F.lit("unknown_status"))
         .when(F.col("_from").isNull(), F.lit("illegal_step")).alias("issue"))
    return flagged.filter(F.col("issue").isNotNull())
