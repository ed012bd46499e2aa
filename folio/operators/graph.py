"""Linking devices of the same person: connected components of clients joined by user ids.

Two clients are linked when both appear with one registered user id. Every client of a user
is linked to the user's smallest client, so a user with very many clients costs one link
each, and the components of those links are the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.components import connected_components
from folio.staging import staged


def client_user_links(log: DataFrame) -> DataFrame:
    """Distinct (client_id, user_id) pairs with a registered user id."""
    return (log.where(F.col("user_id").isNotNull() & (F.col("user_id") != "") & F.col("client_id").isNotNull())
               .select("client_id", "user_id").distinct())


def connected_clients(links: DataFrame) -> DataFrame:
    """(client_id, group_id): the smallest client id of each client's component."""
    first = links.groupBy("user_id").agg(F.min("client_id").alias("b"))
    pairs = links.join(first, "user_id").select(F.col("client_id").alias("a"), "b")
    return connected_components(pairs).select(F.col("node").alias("client_id"), F.col("component").alias("group_id"))


def reader_identity_groups(log: DataFrame) -> DataFrame:
    """Per linked client: its group (smallest client id), and the group's clients and users."""
    links = staged(client_user_links(log), "client-links")
    groups = connected_clients(links)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_clients"))
    users = (links.join(groups, "client_id").select("group_id", "user_id").distinct()
                  .groupBy("group_id").agg(F.count(F.lit(1)).alias("group_users")))
    return (groups.join(sizes, "group_id").join(users, "group_id")
                  .select("client_id", "group_id", "group_clients", "group_users"))


# DuckDB statement of the same groups, by transitive closure over client-to-client links.
READER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT client_id, user_id FROM request_log
  WHERE user_id IS NOT NULL AND user_id <> '' AND client_id IS NOT NULL
), edges AS (
  SELECT DISTINCT a.client_id AS src, b.client_id AS dst FROM links a JOIN links b USING (user_id)
), reach(client_id, other) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.client_id, e.dst FROM reach r JOIN edges e ON r.other = e.src
), groups AS (
  SELECT client_id, min(other) AS group_id FROM reach GROUP BY client_id
)
SELECT g.client_id, g.group_id,
       (SELECT COUNT(*) FROM groups g2 WHERE g2.group_id = g.group_id) AS group_clients,
       (SELECT COUNT(DISTINCT l.user_id) FROM links l JOIN groups g3 ON l.client_id = g3.client_id
        WHERE g3.group_id = g.group_id) AS group_users
FROM groups g
"""
