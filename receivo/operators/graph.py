"""Issuer rings: payers connected through shared issuers.

Connected components of the bipartite payer-issuer graph by alternating
minimum-label propagation with shortcutting: each issuer takes the smallest
label of its payers, each payer the smallest label of its issuers and then
the label of the payer its label names, until nothing changes. Every round
is a few joins and partial aggregations on the distinct edge list; labels are
checkpointed each round so lineage stays short and a lost executor only
recomputes one round. In the end a cluster may hold nearly all payers, so
whatever is looked up by label goes through a join that splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.functions.hot_keys import join_per_key


def issuer_payer_clusters(slips: DataFrame, max_rounds: int = 200) -> DataFrame:
    """One row per payer: its cluster (smallest payer_id in the component, by binary
    string order) and the payer and issuer counts of that component."""
    edges = (
        slips.where(F.col("payer_id").isNotNull() & F.col("issuer_id").isNotNull())
        .select("payer_id", "issuer_id")
        .distinct()
        .checkpoint(eager=True)
    )
    payers = slips.where(F.col("payer_id").isNotNull()).select("payer_id").distinct()
    # binary order of UTF-8 bytes, as a sortable key
    labels = payers.select("payer_id", F.encode("payer_id", "UTF-8").alias("label")).checkpoint(eager=True)
    for _ in range(max_rounds):
        issuer_label = edges.join(labels, "payer_id").groupBy("issuer_id").agg(F.min("label").alias("label"))
        via_issuers = edges.join(issuer_label, "issuer_id").groupBy("payer_id").agg(F.min("label").alias("_new"))
        hop = (
            labels.join(via_issuers, "payer_id", "left")
            .select("payer_id", F.least("label", F.coalesce("_new", "label")).alias("label"), F.col("label").alias("_old"))
            .checkpoint(eager=True)
        )
        changed = hop.where(F.col("label") != F.col("_old")).limit(1).count()
        hop = hop.drop("_old")
        if changed == 0:
            # neighbours agree, so every cluster has one label
            labels = hop
            break
        # shortcut: a payer also takes the label of the payer its label points to,
        # so chains collapse in about log(diameter) rounds instead of diameter / 2
        target = hop.select(F.encode("payer_id", "UTF-8").alias("label"), F.col("label").alias("_via"))
        # every label is the id of a payer, so each one finds its target
        target = hop.groupBy("label").agg(F.count(F.lit(1)).alias("_n")).join(target, "label")
        labels = (
            join_per_key(hop, target, "label", "_n")
            .select("payer_id", F.least("label", "_via").alias("label"))
            .checkpoint(eager=True)
        )
    else:
        raise RuntimeError(f"clusters did not converge in {max_rounds} rounds")
    issuer_label = edges.join(labels, "payer_id").groupBy("issuer_id").agg(F.min("label").alias("label"))
    n_payers = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_payers"))
    n_issuers = issuer_label.groupBy("label").agg(F.count(F.lit(1)).alias("n_issuers"))
    sizes = n_payers.join(n_issuers, "label", "left")
    return join_per_key(labels, sizes, "label", "n_payers").select(
        "payer_id",
        F.decode("label", "UTF-8").alias("cluster"),
        F.col("n_payers").cast("bigint").alias("n_payers"),
        F.coalesce("n_issuers", F.lit(0)).cast("bigint").alias("n_issuers"),
    )
