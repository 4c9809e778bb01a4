"""Reference SQL (DuckDB dialect) stating what the page-store queries return.

Each constant is a format string over the query's parameters: {start} and
{end} are report-window bounds as 'yyyy-MM-dd HH:mm:ss' UTC text, {low} and
{high} normalised hour buckets, and other names the lookup values.  Tables
are read as views named after them.  The tests run these next to the Spark
jobs and compare results.
"""

STORED_PAGES_CTE = """
stored AS (
  SELECT date_hour, user_id, user_name, page_id, domain, page_title, created_at, is_bot
  FROM page_store
  QUALIFY row_number() OVER (PARTITION BY date_hour, user_id, created_at, page_id ORDER BY write_seq DESC) = 1
),
win AS (
  SELECT * FROM stored
  WHERE created_at >= TIMESTAMPTZ '{start}+00' AND created_at < TIMESTAMPTZ '{end}+00'
)"""

PAGE_STORE_SCAN_SQL = "WITH" + STORED_PAGES_CTE + "\nSELECT * FROM stored"

REPORT_WINDOW_PAGES_SQL = "WITH" + STORED_PAGES_CTE + "\nSELECT * FROM win"

BOT_PAGES_SQL = "WITH" + STORED_PAGES_CTE + "\nSELECT * FROM win WHERE is_bot"

HOUR_RANGE_PAGES_SQL = (
    "WITH" + STORED_PAGES_CTE + "\nSELECT * FROM stored WHERE date_hour BETWEEN '{low}' AND '{high}'"
)

DOMAIN_HOUR_COUNTS_SQL = (
    "WITH" + STORED_PAGES_CTE
    + "\nSELECT date_hour, domain, count(*) AS count_pages FROM win GROUP BY date_hour, domain"
)

DOMAIN_HOUR_BOT_COUNTS_SQL = (
    "WITH" + STORED_PAGES_CTE
    + "\nSELECT date_hour, domain, count(*) AS count_pages, count(*) FILTER (WHERE is_bot) AS count_bots"
    + " FROM win GROUP BY date_hour, domain"
)

BOT_DOMAIN_COUNTS_SQL = (
    "WITH" + STORED_PAGES_CTE
    + "\nSELECT '{start}' AS time_start, '{end}' AS time_end, domain, count(*) AS count_bots"
    + " FROM win WHERE is_bot GROUP BY domain"
)

USER_PAGE_TITLES_SQL = (
    "WITH" + STORED_PAGES_CTE
    + "\nSELECT user_id, user_name, list(page_title ORDER BY created_at, page_id) AS page_titles,"
    + " count(*) AS page_count FROM win GROUP BY user_id, user_name"
)

TOP_USERS_SQL = (
    "WITH" + STORED_PAGES_CTE
    + """
SELECT '{start}' AS time_start, '{end}' AS time_end, user_id, user_name,
       list(page_title ORDER BY created_at, page_id) AS page_titles, count(*) AS page_count
FROM win GROUP BY user_id, user_name
ORDER BY page_count DESC, user_id, user_name LIMIT 20"""
)

DOMAINS_BY_HOUR_REPORT_SQL = (
    "WITH" + STORED_PAGES_CTE
    + """,
counts AS (SELECT date_hour, domain, count(*) AS n FROM stored GROUP BY date_hour, domain)
SELECT strftime(strptime(date_hour, '%Y-%m-%d-%H'), '%Y-%m-%d %H:%M:%S') AS time_start,
       strftime(strptime(date_hour, '%Y-%m-%d-%H') + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS time_end,
       list(MAP([domain], [n]) ORDER BY domain) AS statistics
FROM counts GROUP BY date_hour ORDER BY time_start"""
)

BOTS_REPORT_SQL = (
    "WITH" + STORED_PAGES_CTE
    + """,
counts AS (SELECT domain, count(*) AS n FROM win WHERE is_bot GROUP BY domain)
SELECT '{start}' AS time_start, '{end}' AS time_end,
       list({{'domain': domain, 'created_by_bots': n}} ORDER BY domain) AS statistics
FROM counts HAVING count(*) > 0"""
)

TOP_USERS_REPORT_SQL = (
    "WITH" + STORED_PAGES_CTE
    + """,
top AS (
  SELECT user_id, user_name, list(page_title ORDER BY created_at, page_id) AS page_titles, count(*) AS total
  FROM win GROUP BY user_id, user_name ORDER BY total DESC, user_id, user_name LIMIT 20)
SELECT '{start}' AS time_start, '{end}' AS time_end,
       list({{'user_id': user_id, 'user_name': user_name, 'page_titles': page_titles, 'total': total}}
            ORDER BY total DESC, user_id, user_name) AS top_users
FROM top HAVING count(*) > 0"""
)

PAGE_BY_ID_SQL = """
SELECT page_id, user_id, user_name, domain, page_title, created_at FROM page_store
WHERE page_id = '{page_id}'
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY write_seq DESC) = 1"""

PAGES_BY_USER_SQL = """
SELECT page_id, user_id, user_name, domain, page_title, created_at FROM page_store
WHERE user_id = '{user_id}'
QUALIFY row_number() OVER (PARTITION BY user_id, created_at, page_id ORDER BY write_seq DESC) = 1
ORDER BY created_at DESC, page_id"""

PAGES_IN_HOUR_SQL = (
    "WITH" + STORED_PAGES_CTE
    + "\nSELECT * FROM stored WHERE date_hour = '{date_hour}' ORDER BY user_id, created_at DESC, page_id"
)

DISTINCT_DOMAINS_SQL = "SELECT DISTINCT domain FROM page_store"

DOMAIN_PAGE_COUNT_SQL = """
SELECT '{domain}' AS domain, count(*) AS count FROM (
  SELECT DISTINCT domain, created_at, page_id FROM page_store WHERE domain = '{domain}')"""

USER_ACTIVITY_SQL = (
    "WITH" + STORED_PAGES_CTE
    + """
SELECT '{from_hour}' AS from_, '{to_hour}' AS "to", user_id,
       arg_min(user_name, (date_hour, -epoch_us(created_at), page_id)) AS user_name, count(*) AS count
FROM stored WHERE date_hour BETWEEN '{low}' AND '{high}' GROUP BY user_id"""
)

TABLE_PREVIEW_TIME_SQL = (
    "WITH" + STORED_PAGES_CTE
    + """
SELECT page_id, user_id, user_name, domain, page_title, created_at, date_hour, is_bot
FROM stored ORDER BY date_hour, user_id, created_at, page_id LIMIT 10"""
)

PAGE_STORE_COMPACTION_SQL = """
SELECT write_seq, date_hour, user_id, user_name, page_id, domain, page_title, created_at, is_bot FROM page_store
QUALIFY row_number() OVER (PARTITION BY date_hour, user_id, created_at, page_id ORDER BY write_seq DESC) = 1"""

PAGE_ID_COLLISIONS_SQL = (
    "WITH" + STORED_PAGES_CTE
    + """,
per_id AS (
  SELECT page_id, count(*) AS n, count(DISTINCT domain) AS domains FROM stored GROUP BY page_id HAVING count(*) > 1
),
kept AS (
  SELECT page_id, domain AS kept_domain, created_at AS kept_created_at FROM page_store
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY write_seq DESC) = 1
)
SELECT page_id, n AS "rows", domains, kept_domain, kept_created_at FROM per_id JOIN kept USING (page_id)"""
)

USER_NAME_VARIANTS_SQL = (
    "WITH" + STORED_PAGES_CTE
    + """
SELECT user_id, list(DISTINCT user_name ORDER BY user_name) AS names, count(*) AS pages
FROM stored GROUP BY user_id HAVING count(DISTINCT user_name) >= 2"""
)

DOMAIN_PAGES_SQL = """
SELECT page_id, user_id, user_name, domain, page_title, created_at FROM page_store
WHERE domain = '{domain}'
QUALIFY row_number() OVER (PARTITION BY domain, created_at, page_id ORDER BY write_seq DESC) = 1
ORDER BY created_at DESC, page_id"""

CREATOR_RETENTION_SQL = "WITH" + STORED_PAGES_CTE + """,
active AS (
  SELECT user_id, date_trunc('week', created_at)::DATE AS week, count(*) AS n FROM stored GROUP BY ALL
),
weeks AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM active)
SELECT w.cohort_week, w.week,
       (SELECT count(DISTINCT user_id) FROM weeks c WHERE c.cohort_week = w.cohort_week) AS cohort_users,
       count(*) AS active_users, sum(n)::BIGINT AS pages
FROM weeks w GROUP BY w.cohort_week, w.week"""

_SIX = "page_id, user_id, user_name, domain, page_title, created_at"

TABLES_WITHOUT_USER_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  SELECT '{table}' AS table_name, {_SIX}, {extra} FROM page_store
  QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY write_seq DESC) = 1
) WHERE user_id <> '{{erased_user}}'"""
    for table, keys, extra in [
        ("pages_by_id", "page_id", "NULL::VARCHAR AS date_hour, NULL::BOOLEAN AS is_bot"),
        ("pages_by_user", "user_id, created_at, page_id", "NULL, NULL"),
        ("pages_by_domain", "domain, created_at, page_id", "NULL, NULL"),
        ("pages_by_time", "date_hour, user_id, created_at, page_id", "date_hour, is_bot"),
    ]
)

PAGE_VERSIONS_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER w AS n,
         row_number() OVER (PARTITION BY date_hour, user_id, created_at, page_id, user_name, domain, page_title, is_bot
                            ORDER BY write_seq) AS same
  FROM page_store WINDOW w AS (PARTITION BY date_hour, user_id, created_at, page_id ORDER BY write_seq)
),
versions AS (
  SELECT date_hour, user_id, created_at, page_id, user_name, domain, page_title, is_bot,
         min(write_seq) AS from_seq, count(*) AS writes
  FROM ordered GROUP BY date_hour, user_id, created_at, page_id, user_name, domain, page_title, is_bot, n - same
)
SELECT * EXCLUDE (writes),
       lead(from_seq) OVER (PARTITION BY date_hour, user_id, created_at, page_id ORDER BY from_seq) AS to_seq, writes
FROM versions"""

USER_IDENTITIES_SQL = "WITH RECURSIVE" + STORED_PAGES_CTE + """,
names AS (SELECT DISTINCT user_id, user_name FROM stored),
pairs AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM names a JOIN names b USING (user_name) WHERE user_name <> ''),
reach AS (
  SELECT DISTINCT user_id AS a, user_id AS b FROM names
  UNION
  SELECT r.a, p.b FROM reach r JOIN pairs p ON p.a = r.b
),
roots AS (SELECT a AS user_id, min(b) AS identity FROM reach GROUP BY a)
SELECT identity, list_sort(list(DISTINCT user_id)) AS user_ids, list_sort(list(DISTINCT user_name)) AS user_names,
       count(*) AS pages
FROM stored JOIN roots USING (user_id) GROUP BY identity"""

DOMAIN_HOUR_BASELINE_SQL = "WITH" + STORED_PAGES_CTE + """,
counts AS (SELECT domain, date_trunc('hour', created_at) AS hour, count(*) AS n FROM stored GROUP BY ALL),
span AS (SELECT min(hour) AS first, max(hour) AS last FROM counts),
grid AS (
  SELECT domain, hour FROM (SELECT DISTINCT domain FROM counts),
  (SELECT unnest(generate_series(first + INTERVAL 168 HOUR, last, INTERVAL 1 HOUR)) AS hour FROM span)
),
compared AS (
  SELECT g.hour, g.domain, coalesce(sum(n) FILTER (WHERE c.hour = g.hour), 0)::BIGINT AS count_pages,
         coalesce(sum(n) FILTER (WHERE c.hour < g.hour), 0) / 7.0::DOUBLE AS usual_pages
  FROM grid g LEFT JOIN counts c ON c.domain = g.domain AND c.hour BETWEEN g.hour - INTERVAL 168 HOUR AND g.hour
    AND hour(c.hour) = hour(g.hour)
  GROUP BY ALL
)
SELECT strftime(hour, '%Y-%m-%d-%H') AS date_hour, domain, count_pages, usual_pages
FROM compared WHERE count_pages > 0 OR usual_pages > 0"""

TITLE_SPREAD_SQL = "WITH" + STORED_PAGES_CTE + """,
titled AS (
  SELECT trim(regexp_replace(nfc_normalize(page_title), '[ _]+', ' ', 'g'), ' ') AS title, domain, created_at FROM stored
),
reached AS (SELECT title, domain, min(created_at) AS first_page FROM titled WHERE title <> '' GROUP BY ALL),
started AS (
  SELECT *, first_value(domain) OVER w AS first_domain, first_value(first_page) OVER w AS started_at
  FROM reached WINDOW w AS (PARTITION BY title ORDER BY first_page, domain)
)
SELECT first_domain, domain, count(*) AS titles, median((epoch_us(first_page) - epoch_us(started_at)) / 1e6) AS median_delay
FROM started GROUP BY ALL"""
