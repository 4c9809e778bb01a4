r"""Reference SQL (DuckDB dialect) stating what the topic jobs return.

Values are decoded from UTF-8; a value that is not valid UTF-8 or not JSON
reads as all nulls.  Raw events are typed by JSON type (integers within 64
bits, strings, booleans); clean records read ids as their JSON text.  Event
times must be ISO-8601 ('T' or space, optional fraction, zone Z or +-hh:mm,
none meaning UTC, hours 00 to 23).  Constants are format strings; literal
braces are doubled.
"""

ISO_TIME_EXPR = r"""CASE WHEN regexp_full_match({col}, '\d{{4}}-\d{{2}}-\d{{2}}[T ]([01]\d|2[0-3]):\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})?')
  THEN date_trunc('millisecond', TRY_CAST(
       CASE WHEN regexp_matches({col}, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN {col} ELSE {col} || 'Z' END AS TIMESTAMPTZ)) END"""


def _iso(col: str) -> str:
    return ISO_TIME_EXPR.format(col=col).replace("{", "{{").replace("}", "}}")


RAW_EVENTS_CTE = """
raw AS (
  SELECT topic_partition, topic_offset, log_time, try(decode(value)) AS txt FROM input_topic
),
docs AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS d FROM raw),
events AS (
  SELECT topic_partition, topic_offset, log_time,
    CASE WHEN json_type(d, '$.page_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(d, '$.page_id') AS BIGINT) END AS page_id,
    CASE WHEN json_type(d, '$.page_title') = 'VARCHAR' THEN json_extract_string(d, '$.page_title') END AS page_title,
    CASE WHEN json_type(d, '$.performer.user_text') = 'VARCHAR'
         THEN json_extract_string(d, '$.performer.user_text') END AS user_name,
    CASE WHEN json_type(d, '$.performer.user_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(d, '$.performer.user_id') AS BIGINT) END AS user_id,
    CASE WHEN json_type(d, '$.performer.user_is_bot') = 'BOOLEAN'
         THEN json_extract_string(d, '$.performer.user_is_bot') = 'true' END AS is_bot,
    CASE WHEN json_type(d, '$.meta.domain') = 'VARCHAR' THEN json_extract_string(d, '$.meta.domain') END AS domain,
    CASE WHEN json_type(d, '$.meta.dt') = 'VARCHAR' THEN json_extract_string(d, '$.meta.dt') END AS created_at
  FROM docs
),
complete AS (
  SELECT *, """ + _iso("created_at") + """ AS created_ts FROM events
  WHERE page_id IS NOT NULL AND page_title IS NOT NULL AND user_name IS NOT NULL AND user_id IS NOT NULL
    AND domain IS NOT NULL AND created_at IS NOT NULL
)"""

PARSE_PAGE_EVENTS_SQL = (
    "WITH" + RAW_EVENTS_CTE
    + "\nSELECT topic_partition, topic_offset, page_id, page_title, user_name, user_id, is_bot, domain, created_at FROM events"
)

DROP_INCOMPLETE_RECORDS_SQL = (
    "WITH" + RAW_EVENTS_CTE
    + "\nSELECT topic_partition, topic_offset, page_id, page_title, user_name, user_id, is_bot, domain, created_at FROM complete"
)

HOUR_BUCKETS_SQL = (
    "WITH" + RAW_EVENTS_CTE
    + "\nSELECT topic_partition, topic_offset, created_at,"
    + " strftime(created_ts AT TIME ZONE 'UTC', '%Y-%m-%d-%H') AS date_hour FROM complete"
)

USER_HASH_KEYS_SQL = (
    "WITH" + RAW_EVENTS_CTE
    + "\nSELECT topic_partition, topic_offset, user_id, sha256(CAST(user_id AS VARCHAR)) AS key FROM complete"
)

RAW_TOPIC_TO_PAGE_TABLES_SQL = (
    "WITH" + RAW_EVENTS_CTE
    + """,
pages AS (
  SELECT CAST(page_id AS VARCHAR) AS page_id, CAST(user_id AS VARCHAR) AS user_id, user_name, domain, page_title,
         created_ts AS created_at, strftime(created_ts AT TIME ZONE 'UTC', '%Y-%m-%d-%H') AS date_hour, is_bot,
         log_time, topic_partition, topic_offset
  FROM complete WHERE created_ts IS NOT NULL
)
SELECT 'pages_by_id' AS table_name, page_id, user_id, user_name, domain, page_title, created_at,
       NULL::VARCHAR AS date_hour, NULL::BOOLEAN AS is_bot FROM pages
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY log_time DESC, topic_partition DESC, topic_offset DESC) = 1
UNION ALL
SELECT 'pages_by_user', page_id, user_id, user_name, domain, page_title, created_at, NULL, NULL FROM pages
QUALIFY row_number() OVER (PARTITION BY user_id, created_at, page_id ORDER BY log_time DESC, topic_partition DESC, topic_offset DESC) = 1
UNION ALL
SELECT 'pages_by_domain', page_id, user_id, user_name, domain, page_title, created_at, NULL, NULL FROM pages
QUALIFY row_number() OVER (PARTITION BY domain, created_at, page_id ORDER BY log_time DESC, topic_partition DESC, topic_offset DESC) = 1
UNION ALL
SELECT 'pages_by_time', page_id, user_id, user_name, domain, page_title, created_at, date_hour, is_bot FROM pages
QUALIFY row_number() OVER (PARTITION BY date_hour, user_id, created_at, page_id ORDER BY log_time DESC, topic_partition DESC, topic_offset DESC) = 1"""
)

CLEAN_DECODE_CTE = """
raw AS (
  SELECT topic_partition, topic_offset, log_time, value, try(decode(value)) AS txt FROM processed_topic
),
docs AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS d FROM raw),
decoded AS (
  SELECT topic_partition, topic_offset, log_time, value,
    CASE WHEN json_type(d, '$.page_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(d, '$.page_id') END AS page_id,
    CASE WHEN json_type(d, '$.page_title') = 'VARCHAR' THEN json_extract_string(d, '$.page_title') END AS page_title,
    CASE WHEN json_type(d, '$.user_name') = 'VARCHAR' THEN json_extract_string(d, '$.user_name') END AS user_name,
    CASE WHEN json_type(d, '$.user_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(d, '$.user_id') END AS user_id,
    CASE WHEN json_type(d, '$.is_bot') = 'BOOLEAN' THEN json_extract_string(d, '$.is_bot') = 'true' END AS is_bot,
    CASE WHEN json_type(d, '$.domain') = 'VARCHAR' THEN json_extract_string(d, '$.domain') END AS domain,
    CASE WHEN json_type(d, '$.created_at') = 'VARCHAR' THEN json_extract_string(d, '$.created_at') END AS created_at,
    CASE WHEN json_type(d, '$.date_hour') = 'VARCHAR' THEN json_extract_string(d, '$.date_hour') END AS date_hour
  FROM docs
)"""

DECODE_CLEAN_RECORDS_SQL = (
    "WITH" + CLEAN_DECODE_CTE
    + "\nSELECT topic_partition, topic_offset, page_id, page_title, user_name, user_id, is_bot, domain,"
    + " created_at, date_hour FROM decoded"
)

PARSE_CREATED_AT_SQL = (
    "WITH" + CLEAN_DECODE_CTE
    + "\nSELECT topic_partition, topic_offset, created_at AS created_text, " + _iso("created_at")
    + " AS created_at FROM decoded"
)

DUPLICATE_DELIVERIES_SQL = """
SELECT 'input' AS topic, decode(key) AS key, sha256(value) AS value_sha256, count(*) AS copies,
       min(log_time) AS first_log_time, max(log_time) AS last_log_time
FROM input_topic GROUP BY key, value HAVING count(*) >= 2
UNION ALL
SELECT 'processed', decode(key), sha256(value), count(*), min(log_time), max(log_time)
FROM processed_topic GROUP BY key, value HAVING count(*) >= 2"""

LATE_RECORDS_BY_HOUR_SQL = (
    "WITH" + CLEAN_DECODE_CTE
    + r""",
first_seen AS (
  SELECT value, date_hour, min(log_time) AS log_time FROM decoded
  WHERE regexp_full_match(date_hour, '\d{{4}}-\d{{2}}-\d{{2}}-\d{{2}}') AND try_strptime(date_hour, '%Y-%m-%d-%H') IS NOT NULL
  GROUP BY value, date_hour
)
SELECT date_hour, count(*) AS records,
       count(*) FILTER (WHERE log_time >= strptime(date_hour, '%Y-%m-%d-%H')::TIMESTAMP AT TIME ZONE 'UTC' + INTERVAL 2 HOUR) AS late_records
FROM first_seen GROUP BY date_hour"""
)

CLEAN_INPUT_TOPIC_SQL = (
    "WITH" + RAW_EVENTS_CTE
    + "\nSELECT topic_partition, topic_offset, page_id, page_title, user_name, user_id, is_bot, domain, created_at,"
    + " strftime(created_ts AT TIME ZONE 'UTC', '%Y-%m-%d-%H') AS date_hour,"
    + " sha256(CAST(user_id AS VARCHAR)) AS key FROM complete"
)

ACCEPTED_RECORDS_CTE = CLEAN_DECODE_CTE + """,
accepted AS (
  SELECT topic_partition, topic_offset, log_time, page_id, user_id, user_name, domain, page_title,
         """ + _iso("created_at") + """ AS created_at, date_hour, is_bot
  FROM decoded
),
pages AS (
  SELECT * FROM accepted
  WHERE page_id IS NOT NULL AND user_id IS NOT NULL AND domain IS NOT NULL AND date_hour IS NOT NULL
    AND created_at IS NOT NULL
)"""

STORE_PROCESSED_RECORDS_SQL = (
    "WITH" + ACCEPTED_RECORDS_CTE
    + """
SELECT 'pages_by_id' AS table_name, page_id, user_id, user_name, domain, page_title, created_at,
       NULL::VARCHAR AS date_hour, NULL::BOOLEAN AS is_bot FROM pages
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY log_time DESC, topic_partition DESC, topic_offset DESC) = 1
UNION ALL
SELECT 'pages_by_user', page_id, user_id, user_name, domain, page_title, created_at, NULL, NULL FROM pages
QUALIFY row_number() OVER (PARTITION BY user_id, created_at, page_id ORDER BY log_time DESC, topic_partition DESC, topic_offset DESC) = 1
UNION ALL
SELECT 'pages_by_domain', page_id, user_id, user_name, domain, page_title, created_at, NULL, NULL FROM pages
QUALIFY row_number() OVER (PARTITION BY domain, created_at, page_id ORDER BY log_time DESC, topic_partition DESC, topic_offset DESC) = 1
UNION ALL
SELECT 'pages_by_time', page_id, user_id, user_name, domain, page_title, created_at, date_hour, is_bot FROM pages
QUALIFY row_number() OVER (PARTITION BY date_hour, user_id, created_at, page_id ORDER BY log_time DESC, topic_partition DESC, topic_offset DESC) = 1"""
)

STREAM_DOMAIN_HOUR_COUNTS_SQL = (
    "WITH" + ACCEPTED_RECORDS_CTE
    + """,
stored AS (
  SELECT * FROM pages
  QUALIFY row_number() OVER (PARTITION BY date_hour, user_id, created_at, page_id
                             ORDER BY log_time DESC, topic_partition DESC, topic_offset DESC) = 1
)
SELECT date_hour, domain, count(*) AS count_pages FROM stored GROUP BY date_hour, domain"""
)

_UPSERT_TEMPLATE = (
    "WITH" + ACCEPTED_RECORDS_CTE
    + """,
merged AS (
  SELECT page_id, user_id, user_name, domain, page_title, created_at, date_hour, is_bot,
         0 AS tier, NULL::TIMESTAMPTZ AS log_time, NULL::INTEGER AS topic_partition, NULL::BIGINT AS topic_offset,
         write_seq AS seq
  FROM page_store
  QUALIFY row_number() OVER (PARTITION BY {{keys}} ORDER BY write_seq DESC) = 1
  UNION ALL
  SELECT page_id, user_id, user_name, domain, page_title, created_at, date_hour, is_bot,
         1, log_time, topic_partition, topic_offset, NULL
  FROM pages
)
SELECT {{columns}} FROM merged
QUALIFY row_number() OVER (PARTITION BY {{keys}}
                           ORDER BY tier DESC, log_time DESC NULLS LAST, topic_partition DESC NULLS LAST,
                                    topic_offset DESC NULLS LAST, seq DESC NULLS LAST) = 1"""
)

_SIX = "page_id, user_id, user_name, domain, page_title, created_at"

UPSERT_PAGES_BY_ID_SQL = _UPSERT_TEMPLATE.replace("{{keys}}", "page_id").replace("{{columns}}", _SIX)
UPSERT_PAGES_BY_USER_SQL = _UPSERT_TEMPLATE.replace("{{keys}}", "user_id, created_at, page_id").replace("{{columns}}", _SIX)
UPSERT_PAGES_BY_DOMAIN_SQL = _UPSERT_TEMPLATE.replace("{{keys}}", "domain, created_at, page_id").replace("{{columns}}", _SIX)
UPSERT_PAGES_BY_TIME_SQL = _UPSERT_TEMPLATE.replace(
    "{{keys}}", "date_hour, user_id, created_at, page_id").replace("{{columns}}", _SIX + ", date_hour, is_bot")

WRITER_TABLE_REQUESTS_SQL = """
WITH stored AS (""" + STORE_PROCESSED_RECORDS_SQL + """),
by_user AS (SELECT * FROM stored WHERE table_name = 'pages_by_user' AND user_id = '{asked_user}'),
by_domain AS (SELECT * FROM stored WHERE table_name = 'pages_by_domain'),
in_range AS (SELECT * FROM stored WHERE table_name = 'pages_by_time' AND date_hour BETWEEN '{low}' AND '{high}')
SELECT DISTINCT 'domains' AS request, NULL::VARCHAR AS page_id, NULL::VARCHAR AS user_id, NULL::VARCHAR AS user_name, domain,
       NULL::VARCHAR AS page_title, NULL::TIMESTAMPTZ AS created_at, NULL::BIGINT AS count FROM by_domain
UNION ALL
SELECT 'pages_by_user', page_id, user_id, user_name, domain, page_title, created_at, NULL FROM by_user
UNION ALL
SELECT 'domain_count', NULL, NULL, NULL, '{domain}', NULL, NULL, count(*) FROM by_domain WHERE domain = '{domain}'
UNION ALL
SELECT 'page_by_id', page_id, user_id, user_name, domain, page_title, created_at, NULL FROM stored
WHERE table_name = 'pages_by_id' AND page_id = (SELECT page_id FROM by_user ORDER BY created_at DESC, page_id LIMIT 1)
UNION ALL
SELECT 'time_range', NULL, user_id, first(user_name ORDER BY date_hour, created_at DESC, page_id), NULL, NULL, NULL, count(*)
FROM in_range GROUP BY user_id"""

CREATION_SESSIONS_SQL = """
WITH stored AS (""" + STORE_PROCESSED_RECORDS_SQL + """),
pages AS (SELECT user_id, created_at FROM stored WHERE table_name = 'pages_by_user'),
paused AS (
  SELECT *, coalesce(created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE, true)::INT AS new
  FROM pages WINDOW w AS (PARTITION BY user_id ORDER BY created_at)
),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS session FROM paused)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS pages
FROM numbered GROUP BY user_id, session"""

KEY_SIZES_SQL = """
WITH stored AS (""" + STORE_PROCESSED_RECORDS_SQL + """)
SELECT table_name, CASE table_name WHEN 'pages_by_id' THEN page_id WHEN 'pages_by_user' THEN user_id ELSE domain END AS partition_key,
       count(*) AS rows
FROM stored WHERE table_name <> 'pages_by_time' GROUP BY ALL"""
