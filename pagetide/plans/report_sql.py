"""Reference SQL (DuckDB dialect) stating what the report jobs return.

{start} and {end} are the report window's bounds as UTC text.  The replays
are stated set-wise: since stored pages do not change between runs, the
tables they leave hold, per hour or distinct window, what that window's run
computes.  Constants are format strings; literal braces are doubled.
"""

from pagetide.plans.store_sql import STORED_PAGES_CTE
from pagetide.plans.topic_sql import ACCEPTED_RECORDS_CTE, UPSERT_PAGES_BY_TIME_SQL

_REPORTS_FROM_WIN = """
SELECT 'domain_hour' AS report, '{start}' AS time_start, '{end}' AS time_end, date_hour, domain,
       NULL::VARCHAR AS user_id, NULL::VARCHAR AS user_name, NULL::VARCHAR[] AS page_titles, count(*) AS count
FROM win GROUP BY date_hour, domain
UNION ALL
SELECT 'bot_domain', '{start}', '{end}', NULL, domain, NULL, NULL, NULL, count(*)
FROM win WHERE is_bot GROUP BY domain
UNION ALL
SELECT * FROM (
  SELECT 'top_users', '{start}', '{end}', NULL, NULL, user_id, user_name,
         list(page_title ORDER BY created_at, page_id), count(*) AS n
  FROM win GROUP BY user_id, user_name ORDER BY n DESC, user_id, user_name LIMIT 20)"""

PAGE_REPORTS_SQL = "WITH" + STORED_PAGES_CTE + _REPORTS_FROM_WIN

CLEAN_TOPIC_TO_REPORTS_SQL = (
    "WITH" + ACCEPTED_RECORDS_CTE
    + """,
stored AS (
  SELECT * FROM pages
  QUALIFY row_number() OVER (PARTITION BY date_hour, user_id, created_at, page_id
                             ORDER BY log_time DESC, topic_partition DESC, topic_offset DESC) = 1
),
win AS (
  SELECT * FROM stored WHERE created_at >= TIMESTAMPTZ '{start}+00' AND created_at < TIMESTAMPTZ '{end}+00'
)""" + _REPORTS_FROM_WIN
)

RUN_WINDOWS_CTE = STORED_PAGES_CTE[: STORED_PAGES_CTE.index(",\nwin AS")] + """,
runs AS (SELECT date_trunc('hour', as_of AT TIME ZONE 'UTC') AS h FROM report_runs),
wins AS (SELECT DISTINCT h - INTERVAL 7 HOUR AS ws, h - INTERVAL 1 HOUR AS we FROM runs),
in_window AS (
  SELECT w.ws, w.we, s.* FROM wins w JOIN stored s
    ON s.created_at AT TIME ZONE 'UTC' >= w.ws AND s.created_at AT TIME ZONE 'UTC' < w.we
)"""

DOMAIN_HOUR_STATS_BACKFILL_SQL = (
    "WITH" + RUN_WINDOWS_CTE
    + """
SELECT date_hour, domain, count(*) AS count_pages
FROM (SELECT DISTINCT date_hour, user_id, created_at, page_id, domain FROM in_window)
GROUP BY date_hour, domain"""
)

BOT_STATS_BACKFILL_SQL = (
    "WITH" + RUN_WINDOWS_CTE
    + """
SELECT strftime(ws, '%Y-%m-%d %H:%M:%S') AS time_start, strftime(we, '%Y-%m-%d %H:%M:%S') AS time_end,
       domain, count(*) AS count_bots
FROM in_window WHERE is_bot GROUP BY ws, we, domain"""
)

TOP_USERS_BACKFILL_SQL = (
    "WITH" + RUN_WINDOWS_CTE
    + """
SELECT strftime(ws, '%Y-%m-%d %H:%M:%S') AS time_start, strftime(we, '%Y-%m-%d %H:%M:%S') AS time_end,
       user_id, user_name, list(page_title ORDER BY created_at, page_id) AS page_titles, count(*) AS page_count
FROM in_window GROUP BY ws, we, user_id, user_name
QUALIFY row_number() OVER (PARTITION BY ws ORDER BY count(*) DESC, user_id, user_name) <= 20"""
)

REPLAYED_DOCUMENTS_SQL = """
WITH hours AS (""" + DOMAIN_HOUR_STATS_BACKFILL_SQL + """),
bots AS (""" + BOT_STATS_BACKFILL_SQL + """),
users AS (""" + TOP_USERS_BACKFILL_SQL + """)
SELECT 'domains_by_hour' AS report, strftime(strptime(date_hour, '%Y-%m-%d-%H'), '%Y-%m-%d %H:%M:%S') AS time_start,
       strftime(strptime(date_hour, '%Y-%m-%d-%H') + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS time_end,
       list(MAP([domain], [count_pages]) ORDER BY domain) AS domains,
       NULL::STRUCT(domain VARCHAR, created_by_bots BIGINT)[] AS bots,
       NULL::STRUCT(user_id VARCHAR, user_name VARCHAR, page_titles VARCHAR[], total BIGINT)[] AS top_users
FROM hours GROUP BY date_hour
UNION ALL
SELECT 'bots', time_start, time_end, NULL, list(struct_pack(domain := domain, created_by_bots := count_bots) ORDER BY domain), NULL
FROM bots WHERE time_start = (SELECT max(time_start) FROM bots) GROUP BY time_start, time_end
UNION ALL
SELECT 'top_users', time_start, time_end, NULL, NULL,
       list(struct_pack(user_id := user_id, user_name := user_name, page_titles := page_titles, total := page_count)
            ORDER BY page_count DESC, user_id, user_name)
FROM users WHERE time_start = (SELECT max(time_start) FROM users) GROUP BY time_start, time_end"""

LATE_PAGE_CORRECTIONS_SQL = "WITH" + ACCEPTED_RECORDS_CTE + """,
last_run AS (
  SELECT strftime(hour, '%Y-%m-%d-%H') AS date_hour, max(as_of) AS seen_at
  FROM (SELECT as_of, unnest(generate_series(date_trunc('hour', as_of AT TIME ZONE 'UTC') - INTERVAL 7 HOUR,
                                             date_trunc('hour', as_of AT TIME ZONE 'UTC') - INTERVAL 2 HOUR, INTERVAL 1 HOUR)) AS hour
        FROM report_runs) GROUP BY hour
),
then_stored AS (
  SELECT p.date_hour, p.domain FROM pages p JOIN last_run r ON p.date_hour = r.date_hour AND p.log_time < r.seen_at
  QUALIFY row_number() OVER (PARTITION BY p.date_hour, user_id, created_at, page_id
                             ORDER BY log_time DESC, topic_partition DESC, topic_offset DESC) = 1
),
now_stored AS (
  SELECT date_hour, domain FROM pages
  QUALIFY row_number() OVER (PARTITION BY date_hour, user_id, created_at, page_id
                             ORDER BY log_time DESC, topic_partition DESC, topic_offset DESC) = 1
),
both_counts AS (
  SELECT date_hour, domain, count(*) FILTER (WHERE reported) AS reported_pages, count(*) FILTER (WHERE NOT reported) AS actual_pages
  FROM (SELECT *, true AS reported FROM then_stored UNION ALL SELECT *, false FROM now_stored) GROUP BY ALL
)
SELECT * FROM both_counts WHERE reported_pages <> actual_pages"""

_WINDOW_OF_RUN = """
SELECT * FROM {{pages}} WHERE created_at >= TIMESTAMPTZ '{start}+00' {{shift}} AND created_at < TIMESTAMPTZ '{end}+00' {{shift}}"""

_WINDOW_TABLES = """
SELECT 'bot_domain_stats' AS table_name, strftime(TIMESTAMP '{start}' {{shift}}, '%Y-%m-%d %H:%M:%S') AS time_start,
       strftime(TIMESTAMP '{end}' {{shift}}, '%Y-%m-%d %H:%M:%S') AS time_end, NULL::VARCHAR AS date_hour, domain,
       NULL::VARCHAR AS user_id, NULL::VARCHAR AS user_name, NULL::VARCHAR[] AS page_titles, count(*) AS count
FROM {{run}} WHERE is_bot GROUP BY domain
UNION ALL
SELECT * FROM (
  SELECT 'top_users_stats', strftime(TIMESTAMP '{start}' {{shift}}, '%Y-%m-%d %H:%M:%S'),
         strftime(TIMESTAMP '{end}' {{shift}}, '%Y-%m-%d %H:%M:%S'), NULL, NULL, user_id, user_name,
         list(page_title ORDER BY created_at, page_id), count(*) AS n
  FROM {{run}} GROUP BY user_id, user_name ORDER BY n DESC, user_id, user_name LIMIT 20)"""


def _of_run(text: str, run: str, pages: str, shift: str) -> str:
    return text.replace("{{run}}", run).replace("{{pages}}", pages).replace("{{shift}}", shift)


REPORTS_AROUND_MERGE_SQL = (
    "WITH" + STORED_PAGES_CTE + ",\nmerged AS (" + UPSERT_PAGES_BY_TIME_SQL + "),"
    + "\nrun_1 AS (" + _of_run(_WINDOW_OF_RUN, "run_1", "stored", "") + "),"
    + "\nrun_2 AS (" + _of_run(_WINDOW_OF_RUN, "run_2", "merged", "+ INTERVAL 1 HOUR") + ")"
    + _of_run(_WINDOW_TABLES, "run_1", "stored", "") + "\nUNION ALL"
    + _of_run(_WINDOW_TABLES, "run_2", "merged", "+ INTERVAL 1 HOUR")
    + """
UNION ALL
SELECT 'domain_hour_stats', NULL, NULL, date_hour, domain, NULL, NULL, NULL, count(*)
FROM (SELECT date_hour, domain FROM run_1 WHERE created_at < TIMESTAMPTZ '{start}+00' + INTERVAL 1 HOUR
      UNION ALL SELECT date_hour, domain FROM run_2) GROUP BY date_hour, domain"""
)
