"""Members connected through shared phone numbers or mail addresses.

Fraud rings register many members but reuse contacts.  Two members are linked
when they share one; groups follow links over any number of steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.functions.text import ascii_lower
from swipeguard.operators.components import connected_components
from swipeguard.operators.rules import FRAUD, GENUINE
from swipeguard.plans.ledger import HISTORY_AND_LEDGER_CTES, ledger_from_history
from swipeguard.sources.tables import Tables


def comparable_contact(kind: str = "kind", value: str = "value") -> Column:
    """The part of a contact that counts: a phone's digits, a mail address
    without surrounding spaces or capitals.  Null for what links nobody."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    address = ascii_lower(F.trim(value))
    return F.when((F.col(kind) == "phone") & (digits != ""), digits).when(
        (F.col(kind) == "email") & address.contains("@"), address
    )


def contact_links(contacts: DataFrame) -> DataFrame:
    """Each member of a contact linked to its lowest member: as many links as
    the contact has members, however many share it."""
    held = (
        contacts.select("member_id", "kind", comparable_contact().alias("contact"))
        .where("member_id IS NOT NULL AND contact IS NOT NULL")
        .distinct()
    )
    lowest = held.groupBy("kind", "contact").agg(F.min("member_id").alias("b"), F.count("*").alias("n"))
    return held.join(lowest.where("n > 1"), ["kind", "contact"]).select(F.col("member_id").alias("a"), "b")


def linked_groups(contacts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Members of groups of two or more, with the group's size and fraud share."""
    groups = connected_components(contact_links(contacts)).select(
        F.col("node").alias("member_id"), F.col("component").alias("group_id")
    )
    labelled = (
        ledger.where(F.col("status").isin(GENUINE, FRAUD))
        .groupBy("member_id")
        .agg(F.count("*").alias("n"), F.count_if(F.col("status") == FRAUD).alias("n_fraud"))
    )
    per_group = (
        groups.join(labelled, "member_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("n_members"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_payments"),
            (F.sum("n_fraud") / F.sum("n")).alias("fraud_share"),
        )
    )
    return groups.join(per_group, "group_id").select(
        "member_id", "group_id", "n_members", "n_payments", "fraud_share"
    )


def linked_members(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of members linked through shared contacts, with each group's fraud share."""
    return linked_groups(Tables(spark, folder).member_contacts, ledger_from_history(spark, folder))


# -- the same in plain SQL (DuckDB dialect), for checking ----------------------

LINKED_MEMBERS_SQL = f"""
WITH RECURSIVE {HISTORY_AND_LEDGER_CTES},
held AS (
  SELECT DISTINCT member_id, kind,
         CASE kind WHEN 'phone' THEN nullif(regexp_replace(value, '[^0-9]', '', 'g'), '')
                   WHEN 'email' THEN CASE WHEN contains(value, '@') THEN
                     translate(trim(value), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END
         END AS contact
  FROM member_contacts WHERE member_id IS NOT NULL
),
link AS (
  SELECT member_id AS a, min(member_id) OVER (PARTITION BY kind, contact) AS b FROM held WHERE contact IS NOT NULL
),
edge AS (SELECT a, b FROM link WHERE a <> b UNION SELECT b, a FROM link WHERE a <> b),
reach AS (SELECT a, b FROM edge UNION SELECT reach.a, edge.b FROM reach JOIN edge ON reach.b = edge.a),
grouped AS (SELECT a AS member_id, min(b) AS group_id FROM reach GROUP BY a),
paid AS (
  SELECT member_id, count(*) AS n, count(*) FILTER (WHERE status = 'FRAUD') AS n_fraud
  FROM ledger WHERE status IN ('GENUINE', 'FRAUD') GROUP BY member_id
)
SELECT member_id, group_id, count(*) OVER g AS n_members,
       CAST(coalesce(sum(n) OVER g, 0) AS BIGINT) AS n_payments, sum(n_fraud) OVER g / sum(n) OVER g AS fraud_share
FROM grouped LEFT JOIN paid USING (member_id)
WINDOW g AS (PARTITION BY group_id)
"""
