"""Find households and duplicate identities by clustering names linked by shared email addresses or phone numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.emails import email_key
from tallybook.functions.text import phone_digits
from tallybook.operators.conform import filter_named_rows
from tallybook.operators.reconcile import distinct_names
from tallybook.scale.components import connected_components
from tallybook.scale.lookup import lookup_join

# Contacts shared by more than this many names, such as 000-000-0000, are treated as placeholders and ignored.
PLACEHOLDER_NAME_THRESHOLD = 20


def identity_groups(
    snapshot: DataFrame, max_names_per_contact: int = PLACEHOLDER_NAME_THRESHOLD
) -> DataFrame:
    """Return each cleaned name with its `group_name` (the group's first name in code point order) and `group_size`."""
    named_rows = filter_named_rows(snapshot)
    contacts = F.array(
        email_key("email_address"),
        phone_digits("phone_mobile"),
        phone_digits("phone_other"),
    )
    name_contacts = (
        named_rows.select("full_name", F.explode(contacts).alias("contact"))
        .filter(F.isnotnull("contact"))
        .distinct()
    )

    # Linking every name to its contact's first name connects them all with only one edge each.
    contact_stats = name_contacts.groupBy("contact").agg(
        F.min("full_name").alias("first_holder"), F.count("*").alias("names")
    )
    shared_contacts = contact_stats.filter(
        F.col("names").between(2, max_names_per_contact)
    )
    edges = lookup_join(name_contacts, shared_contacts, "contact", "inner").filter(
        F.col("full_name") != F.col("first_holder")
    )
    components = connected_components(
        edges.select("full_name", "first_holder").toDF("a", "b")
    )

    groups = components.groupBy("component").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    linked_names = lookup_join(
        components, groups, "component", "inner"
    ).withColumnRenamed("node", "full_name")
    all_names = distinct_names(named_rows).join(linked_names, "full_name", "left")
    return all_names.select(
        "full_name",
        F.coalesce("group_name", "full_name").alias("group_name"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
