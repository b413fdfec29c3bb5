"""Detect duplicate party records that represent the same firm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.money import or_zero
from ledgerclose.functions.text import clean_identifier
from ledgerclose.operators.generic.graphs import connected_components
from ledgerclose.operators.generic.joins import join_aggregated
from ledgerclose.operators.subledger.items import filter_uncleared

IDENTIFIER_COLUMNS = ("tax_number", "bank_account")


def group_duplicate_parties(parties: DataFrame, items: DataFrame) -> DataFrame:
    """Group parties that are linked, directly or transitively, by shared identifiers.

    Each group is keyed by its lowest party ID. A party is linked only to the lowest party with the
    same identifier, so a placeholder value shared by many records adds just one edge per record.
    """
    cleaned_identifiers = F.array(
        [clean_identifier(name) for name in IDENTIFIER_COLUMNS]
    )
    party_identifiers = parties.select(
        "party", F.posexplode(cleaned_identifiers).alias("kind", "identifier")
    ).filter("identifier != ''")
    shared_identifiers = (
        party_identifiers.groupBy("kind", "identifier")
        .agg(F.min("party").alias("least_holder"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = join_aggregated(
        party_identifiers, shared_identifiers, ["kind", "identifier"]
    ).select("party", "least_holder")
    members = connected_components(edges).toDF("party", "group_party")
    groups = (
        members.join(filter_uncleared(items).groupBy("party").count(), "party", "left")
        .groupBy("group_party")
        .agg(
            F.count("*").alias("group_size"),
            or_zero(F.sum("count")).alias("group_open_items"),
        )
    )
    return join_aggregated(members, groups, ["group_party"]).select(
        "party", *groups.columns
    )
