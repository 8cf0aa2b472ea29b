"""DuckDB SQL equivalent of the network profile, computed from the explicit edge list."""

from marquee.plans.listings_sql import STAGES

ACTOR_NETWORK_PROFILE = f"""{STAGES}, degrees AS (
    SELECT actor, count(*) AS n, sum(weight) AS weights FROM links GROUP BY actor
), corners AS (
    SELECT a.actor, count(*) AS closed
    FROM links a
    JOIN links b ON a.actor = b.actor AND a.partner < b.partner
    SEMI JOIN links c ON c.actor = a.partner AND c.partner = b.partner
    GROUP BY a.actor
)
SELECT actor, coalesce(n, 0) AS degree, coalesce(weights, 0)::BIGINT AS collaborations,
       coalesce(closed, 0) AS triangles, coalesce(closed / (n * (n - 1) / 2), 0) AS clustering
FROM (SELECT DISTINCT actor FROM credits)
LEFT JOIN degrees USING (actor) LEFT JOIN corners USING (actor)
"""
