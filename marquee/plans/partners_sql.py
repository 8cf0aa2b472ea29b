"""DuckDB SQL equivalents of the collaboration analyses, using plain self-joins."""

from marquee.plans.listings_sql import STAGES

TOP_COLLABORATORS = f"""{STAGES}
SELECT actor, row_number() OVER (PARTITION BY actor ORDER BY weight DESC, partner)::INT AS rank,
       partner, weight AS collaboration_count, weight / n AS share
FROM links JOIN (SELECT actor, count(*) AS n FROM credits GROUP BY actor) USING (actor)
QUALIFY rank <= 3
"""

RECURRING_TRIOS = f"""{STAGES}
SELECT a.actor AS actor1, b.actor AS actor2, c.actor AS actor3, count(*) AS title_count
FROM credits a
JOIN credits b ON a.title = b.title AND a.actor < b.actor
JOIN credits c ON b.title = c.title AND b.actor < c.actor
GROUP BY ALL HAVING count(*) >= 3
"""

SIMILAR_CASTS = f"""{STAGES}, casts AS (
    SELECT *, count(*) OVER (PARTITION BY title) AS n FROM credits
)
SELECT a.title AS title1, b.title AS title2, count(*) AS shared_names,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM casts a JOIN casts b ON a.actor = b.actor AND a.title < b.title
GROUP BY a.title, b.title, a.n, b.n HAVING shared_names >= 3 AND similarity >= 0.5
"""

SUGGESTED_COLLABORATORS = f"""{STAGES}, close_pairs AS (
    SELECT a.actor, b.actor AS candidate, count(*) AS common_partners
    FROM links a JOIN links b ON a.partner = b.partner AND a.actor <> b.actor
    WHERE a.weight >= 2 AND b.weight >= 2 GROUP BY ALL HAVING count(*) >= 2
)
SELECT c.actor,
       row_number() OVER (PARTITION BY c.actor ORDER BY common_partners DESC, candidate)::INT
           AS rank,
       candidate, common_partners
FROM close_pairs c ANTI JOIN links l ON c.actor = l.actor AND c.candidate = l.partner
QUALIFY rank <= 3
"""
