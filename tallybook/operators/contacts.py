"""Mailing lists and data quality reports for client email addresses.

A customer is a client with an invoice. A lead is a client with an estimate and no invoice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.emails import (
    addresses_in,
    has_bad_email_chars,
    has_multiple_at,
    is_valid_email,
)
from tallybook.functions.text import clean, strip
from tallybook.operators.reconcile import distinct_names
from tallybook.scale.lookup import lookup_join


def segment_names(estimates: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return one row per name with a document; `is_customer` is false for leads. Uses one shuffle for both tables."""
    all_names = estimates.select("full_name", F.lit(False).alias("is_customer"))
    all_names = all_names.union(invoices.select("full_name", F.lit(True))).filter(
        F.isnotnull("full_name")
    )
    return all_names.groupBy("full_name").agg(
        F.bool_or("is_customer").alias("is_customer")
    )


def clients_with_invoices(clients: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the client rows for customers. Multiple invoices do not duplicate a row."""
    return lookup_join(clients, distinct_names(invoices), "full_name", "left_semi")


def clients_with_only_estimates(
    clients: DataFrame, estimates: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return the client rows for leads."""
    leads = (
        segment_names(estimates, invoices)
        .filter(~F.col("is_customer"))
        .select("full_name")
    )
    return lookup_join(clients, leads, "full_name", "left_semi")


def valid_contacts(clients: DataFrame) -> DataFrame:
    """Return the name and email of each client row with a valid email address."""
    return clients.select("full_name", "email_address").filter(
        is_valid_email("email_address")
    )


def distinct_contacts(clients: DataFrame) -> DataFrame:
    """Return the distinct pairs of name and valid email, before deduplication by email."""
    return valid_contacts(clients).distinct()


def deduplicate_by_email(clients: DataFrame) -> DataFrame:
    """Keep the first row per exact email address, ordered by name with nulls last. The other columns break ties."""
    other_cols = [
        column
        for column in clients.columns
        if column not in ("full_name", "email_address")
    ]
    first_row = F.min(
        F.struct(F.isnull("full_name").alias("_nameless"), "full_name", *other_cols)
    )
    deduplicated = clients.groupBy("email_address").agg(first_row.alias("first"))
    return deduplicated.select("email_address", "first.*").select(*clients.columns)


def customer_contacts(clients: DataFrame, invoices: DataFrame) -> DataFrame:
    """Build the customer mailing list, with one row per email address."""
    return deduplicate_by_email(
        clients_with_invoices(valid_contacts(clients), invoices)
    )


def lead_contacts(
    clients: DataFrame, estimates: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Build the lead mailing list. Filtering precedes deduplication, so emails shared with customers are on both lists."""
    return deduplicate_by_email(
        clients_with_only_estimates(valid_contacts(clients), estimates, invoices)
    )


def all_contacts(clients: DataFrame) -> DataFrame:
    """Build the mailing list of all clients, with or without documents, with one row per email address."""
    return deduplicate_by_email(valid_contacts(clients))


def missing_email_clients(clients: DataFrame) -> DataFrame:
    """Return rows with a null email. Empty strings and placeholders do not count as missing."""
    return clients.filter(F.isnull("email_address"))


def malformed_email_clients(clients: DataFrame) -> DataFrame:
    """Return rows whose email contains an invalid character, including duplicates."""
    return clients.filter(has_bad_email_chars("email_address"))


def multi_email_clients(clients: DataFrame) -> DataFrame:
    """Return one row per distinct email value containing multiple @ signs."""
    return deduplicate_by_email(clients.filter(has_multiple_at("email_address")))


def recovered_addresses(snapshot: DataFrame) -> DataFrame:
    """Extract complete addresses from email fields that the mailing lists reject, numbered from 1 within each row."""
    rejected = snapshot.filter(
        has_bad_email_chars("email_address") | has_multiple_at("email_address")
    )
    extracted = rejected.select(
        "row_pos", "full_name", F.posexplode(addresses_in("email_address"))
    )
    return extracted.select(
        "row_pos",
        F.col("col").alias("email_address"),
        (F.col("pos") + 1).alias("position"),
        "full_name",
    )


def find_shared_emails(
    clients: DataFrame, estimates: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Find emails shared by multiple names, ignoring email case, with customer and lead counts for each."""
    contacts = clients.filter(
        F.isnotnull("full_name") & F.col("email_address").contains("@")
    )
    contacts = contacts.select(
        "full_name", F.lower(strip("email_address")).alias("email_address")
    )
    segmented = lookup_join(
        contacts, segment_names(estimates, invoices), "full_name"
    ).distinct()
    per_address = segmented.groupBy("email_address").agg(
        F.count("*").alias("name_count"),
        F.count_if("is_customer").alias("customer_count"),
        F.count_if(~F.col("is_customer")).alias("lead_count"),
        F.min("full_name").alias("first_name_sorted"),
    )
    return per_address.filter(F.col("name_count") > 1)


def find_emails_broken_by_cleaning(
    clients: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Find stored emails that were valid until cleaning replaced underscores with spaces, with their exported values."""
    email = F.col("email_address")
    originals = snapshot.filter(
        is_valid_email(strip(email)) & email.contains("_")
    ).select(
        clean("full_name").alias("full_name"),
        clean(email).alias("cleaned"),
        strip(email).alias("exported"),
    )
    originals = originals.groupBy("full_name", "cleaned").agg(
        F.min("exported").alias("exported_address")
    )
    malformed = malformed_email_clients(clients).select(
        "full_name", strip(email).alias("cleaned"), email.alias("stored_address")
    )
    return (
        lookup_join(malformed, originals, ["full_name", "cleaned"], "inner")
        .drop("cleaned")
        .distinct()
    )
