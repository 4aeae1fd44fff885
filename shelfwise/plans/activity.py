"""Questions about user events, with their SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import activity
from shelfwise.sources.tables import read_table


def signup_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each user gets from signup over view and click to purchase within a day, and when."""
    return activity.funnel(read_table(spark, data_dir, "events"))


SIGNUP_PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT user_id, ts AS start, ts FROM e WHERE event_type = 'signup'),
v AS (SELECT user_id, start, MIN(e.ts) AS ts FROM s JOIN e USING (user_id)
      WHERE event_type = 'view' AND e.ts > s.ts AND e.ts <= start + INTERVAL 24 HOUR GROUP BY 1, 2),
c AS (SELECT user_id, start, MIN(e.ts) AS ts FROM v JOIN e USING (user_id)
      WHERE event_type = 'click' AND e.ts > v.ts AND e.ts <= start + INTERVAL 24 HOUR GROUP BY 1, 2),
p AS (SELECT user_id, start, MIN(e.ts) AS ts FROM c JOIN e USING (user_id)
      WHERE event_type = 'purchase' AND e.ts > c.ts AND e.ts <= start + INTERVAL 24 HOUR GROUP BY 1, 2),
a AS (SELECT user_id, 1 AS n, ts FROM s UNION ALL SELECT user_id, 2, ts FROM v
      UNION ALL SELECT user_id, 3, ts FROM c UNION ALL SELECT user_id, 4, ts FROM p)
SELECT user_id, MAX(n) AS steps_reached, arg_min(ts, (-n, ts)) AS reached_at FROM a GROUP BY 1
"""


def profile_event_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields the events' JSON properties hold, of which kinds, and how many texts can't be read."""
    return activity.profile_json(read_table(spark, data_dir, "events"), "props")


PROFILE_EVENT_PROPERTIES_SQL = """
WITH p AS (SELECT props, CASE WHEN json_valid(props) THEN json_type(props) END AS t FROM events),
f AS (SELECT unnest(json_keys(props)) AS field, props FROM p WHERE t = 'OBJECT'),
k AS (SELECT field, json_type(json_extract(props, '$."' || field || '"')) AS t FROM f)
SELECT field, CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number' WHEN t = 'VARCHAR' THEN 'string' ELSE lower(t) END AS kind,
       COUNT(*) AS "rows" FROM k GROUP BY 1, 2
UNION ALL
SELECT NULL, CASE WHEN props IS NULL THEN 'missing' WHEN t IS NULL THEN 'invalid' WHEN t = 'OBJECT' THEN 'empty' ELSE 'not an object' END, COUNT(*)
FROM p WHERE t IS DISTINCT FROM 'OBJECT' OR len(json_keys(props)) = 0 GROUP BY 2
"""
