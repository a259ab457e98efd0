"""Record linkage for duplicate complaints and superseded recalls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.ingest.records import LAYOUTS
from defectlens.operators.graph import connected_components, find_roots
from defectlens.operators.joins import lookup_join
from defectlens.schemas import RECALLS
from defectlens.sinks.scratch import materialize

# Two complaints report the same incident if they match on all columns of either key.
INCIDENT_MATCH_KEYS = (("vin", "incident_date"), ("make", "received_date", "narrative"))


def find_duplicate_groups(complaints: DataFrame) -> DataFrame:
    """Group complaints that match on :data:`INCIDENT_MATCH_KEYS`, directly or transitively.

    Matching complaints are linked to their smallest ``complaint_pk`` rather than pairwise, so the
    number of edges is linear in the group size.
    """
    signatures = materialize(
        complaints.select(
            F.col("complaint_pk").alias("node"),
            F.explode(F.array(*map(_hash_columns, INCIDENT_MATCH_KEYS))).alias(
                "signature"
            ),
        ).dropna(),
        "signatures",
    )
    duplicate_signatures = (
        signatures.groupBy("signature")
        .agg(F.min("node").alias("neighbor"), F.count("*").alias("members"))
        .where(F.col("members") > 1)
    )
    edges = lookup_join(
        signatures, duplicate_signatures, ["signature"], "inner"
    ).select("node", "neighbor")
    members = materialize(connected_components(edges), "members")
    groups = members.groupBy("label").agg(
        F.min("node").alias("group_pk"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["label"]).select(
        F.col("node").alias("complaint_pk"), "group_pk", "group_size"
    )


def resolve_supersession_chains(recalls: DataFrame) -> DataFrame:
    """Follow each recall's ``supersedes`` references back to the original campaign.

    Origin, depth and age are null for a recall whose chain contains a cycle.
    """
    superseded_key = F.concat(
        F.lit(LAYOUTS[RECALLS].key_prefix), F.col("supersedes")
    ).alias("named")
    campaigns = materialize(
        recalls.select("recall_pk", "report_date", superseded_key), "campaigns"
    )
    parent_lookup = campaigns.selectExpr("recall_pk AS named", "recall_pk AS parent_pk")
    with_parents = lookup_join(campaigns, parent_lookup, ["named"])
    roots = find_roots(
        with_parents.select("recall_pk", "parent_pk").toDF("node", "parent")
    )
    with_roots = with_parents.join(
        roots.toDF("recall_pk", "origin_pk", "depth"), "recall_pk", "left"
    )
    origins = campaigns.select("recall_pk", "report_date").toDF(
        "origin_pk", "origin_date"
    )
    return lookup_join(with_roots, origins, ["origin_pk"]).select(
        "recall_pk",
        "parent_pk",
        "origin_pk",
        F.col("depth").cast("int"),
        F.datediff("report_date", "origin_date").alias("days_since_origin"),
    )


def _hash_columns(names: tuple[str, ...]) -> Column:
    """Return a SHA-256 digest of the named columns, or null if any of them is null."""
    values = [F.col(name).cast("string") for name in names]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.unhex(F.sha2(F.concat(*length_prefixed), 256))
