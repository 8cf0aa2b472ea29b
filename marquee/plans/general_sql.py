"""DuckDB SQL equivalents of the general operator queries."""

from marquee.plans.listings_sql import split_words_sql

COOCCURRENCE_PAIRS = """
WITH members AS (SELECT DISTINCT l_orderkey, l_suppkey FROM lineitem)
SELECT a.l_suppkey AS member1, b.l_suppkey AS member2, count(*) AS shared_groups
FROM members a JOIN members b ON a.l_orderkey = b.l_orderkey AND a.l_suppkey < b.l_suppkey
GROUP BY ALL
"""

TOP_TERMS = f"""
SELECT word, count(*) AS word_frequency
FROM (SELECT unnest({split_words_sql("text")}) AS word FROM documents)
GROUP BY word ORDER BY word_frequency DESC, word LIMIT 20
"""

TOP_PER_GROUP = """
SELECT p_type,
       row_number() OVER (PARTITION BY p_type ORDER BY p_retailprice DESC, p_partkey)::INT AS rank,
       p_partkey, p_retailprice
FROM part WHERE NOT isnan(p_retailprice) QUALIFY rank <= 10
"""

BEST_PER_KEY = """
SELECT user_id, event_type, event_id, value, ts, props
FROM events
QUALIFY row_number() OVER (
    PARTITION BY user_id, event_type ORDER BY value DESC, event_id, ts, props) = 1
"""

GROUP_PROFILE = """
SELECT o_orderstatus, year(o_orderdate)::INT AS year, count(*) AS count,
       avg(o_totalprice) AS avg_price, stddev_samp(o_totalprice) AS stddev_price,
       min(o_totalprice) AS min_price, max(o_totalprice) AS max_price,
       max(o_totalprice) - min(o_totalprice) AS price_range, sum(o_totalprice) AS total_price
FROM orders WHERE isfinite(o_totalprice) GROUP BY 1, 2 HAVING count(*) > 5
"""
