r"""Reference SQL (DuckDB dialect) stating what the feed-frame jobs return.

FRAME_CHECKS_CTE reads each frame's payload the way the producer and cleaner
do: JSON that does not parse reads as null; fields are typed by their JSON
type (an integer id must be a JSON integer within 64 bits, text must be a JSON
string); the event time must be ISO-8601 ('T' or space, optional fraction,
zone Z or +-hh:mm, none meaning UTC, hours 00 to 23) and is truncated to
milliseconds.  Every constant is a format string: {start} and {end} are
report-window bounds as UTC text, and literal braces are doubled.
"""

FRAME_CHECKS_CTE = r"""
f AS (
  SELECT seq, event, data, CASE WHEN json_valid(data) THEN data END AS d FROM feed_frames
),
typed AS (
  SELECT seq, event, data, d,
    event = 'message' AS is_message,
    coalesce(json_type(d) = 'OBJECT', false) AS is_json_object,
    coalesce(json_type(d, '$.meta') = 'OBJECT' AND json_exists(d, '$.meta.domain'), false) AS has_domain_key,
    (json_type(d, '$.performer') IS NULL OR json_type(d, '$.performer') = 'OBJECT') AS performer_ok,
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
    CASE WHEN json_type(d, '$.meta.dt') = 'VARCHAR' THEN json_extract_string(d, '$.meta.dt') END AS dt
  FROM f
),
checks AS (
  SELECT *,
    (page_id IS NOT NULL AND page_title IS NOT NULL AND user_name IS NOT NULL AND user_id IS NOT NULL
     AND domain IS NOT NULL AND dt IS NOT NULL) AS is_complete,
    CASE WHEN regexp_full_match(dt, '\d{{4}}-\d{{2}}-\d{{2}}[T ]([01]\d|2[0-3]):\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})?')
         THEN date_trunc('millisecond', TRY_CAST(
              CASE WHEN regexp_matches(dt, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN dt ELSE dt || 'Z' END AS TIMESTAMPTZ))
    END AS created_ts
  FROM typed
),
pages AS (
  SELECT seq, CAST(page_id AS VARCHAR) AS page_id, CAST(user_id AS VARCHAR) AS user_id, user_name, domain,
         page_title, created_ts AS created_at, strftime(created_ts AT TIME ZONE 'UTC', '%Y-%m-%d-%H') AS date_hour, is_bot
  FROM checks
  WHERE is_message AND is_json_object AND has_domain_key AND performer_ok AND is_complete AND created_ts IS NOT NULL
)"""

FEED_FRAME_SCAN_SQL = "SELECT seq, event, data FROM feed_frames"

MESSAGE_FRAMES_SQL = "SELECT seq, received_at, event, frame_id, data FROM feed_frames WHERE event = 'message'"

ADMIT_EVENTS_SQL = (
    "WITH" + FRAME_CHECKS_CTE
    + "\nSELECT seq, data FROM checks WHERE is_message AND is_json_object AND has_domain_key AND performer_ok"
)

ROUTING_CTE = FRAME_CHECKS_CTE + r""",
candidates AS (
  SELECT seq, data,
    CASE json_type(d, '$.performer.user_id')
      WHEN 'VARCHAR' THEN nullif(json_extract_string(d, '$.performer.user_id'), '')
      WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(d, '$.performer.user_id') = 'true' THEN 'True' END
      ELSE CASE WHEN json_type(d, '$.performer.user_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND CAST(json_extract_string(d, '$.performer.user_id') AS DOUBLE) <> 0
                THEN json_extract_string(d, '$.performer.user_id') END
    END AS from_user,
    CASE json_type(d, '$.page_id')
      WHEN 'VARCHAR' THEN nullif(json_extract_string(d, '$.page_id'), '')
      WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(d, '$.page_id') = 'true' THEN 'True' END
      ELSE CASE WHEN json_type(d, '$.page_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND CAST(json_extract_string(d, '$.page_id') AS DOUBLE) <> 0
                THEN json_extract_string(d, '$.page_id') END
    END AS from_page,
    CASE json_type(d, '$.meta.id')
      WHEN 'VARCHAR' THEN nullif(json_extract_string(d, '$.meta.id'), '')
      WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(d, '$.meta.id') = 'true' THEN 'True' END
      ELSE CASE WHEN json_type(d, '$.meta.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND CAST(json_extract_string(d, '$.meta.id') AS DOUBLE) <> 0
                THEN json_extract_string(d, '$.meta.id') END
    END AS from_meta
  FROM checks WHERE is_message AND is_json_object AND has_domain_key AND performer_ok
)
"""

ROUTED_KEY = """coalesce(from_user, from_page, from_meta, sha256(data))"""

ROUTING_KEYS_SQL = (
    "WITH" + ROUTING_CTE
    + "SELECT seq, " + ROUTED_KEY + """ AS key,
       CASE WHEN from_user IS NOT NULL THEN 'user_id' WHEN from_page IS NOT NULL THEN 'page_id'
            WHEN from_meta IS NOT NULL THEN 'meta_id' ELSE 'hash' END AS source
FROM candidates"""
)

FEED_TO_INPUT_TOPIC_SQL = "WITH" + ROUTING_CTE + "SELECT seq, " + ROUTED_KEY + " AS key, data AS value FROM candidates"

REJECTED_RECORDS_SQL = (
    "WITH" + FRAME_CHECKS_CTE
    + """
SELECT seq, CASE WHEN NOT is_message THEN 'not_message' WHEN NOT is_json_object THEN 'bad_json'
                 WHEN NOT has_domain_key THEN 'no_domain_key' WHEN NOT performer_ok THEN 'bad_performer'
                 WHEN NOT is_complete THEN 'incomplete' ELSE 'bad_time' END AS reason
FROM checks
WHERE NOT (is_message AND is_json_object AND has_domain_key AND performer_ok AND is_complete AND created_ts IS NOT NULL)"""
)

INGEST_STAGE_COUNTS_SQL = (
    "WITH" + FRAME_CHECKS_CTE
    + """
SELECT 'frames' AS stage, count(*) AS rows FROM checks
UNION ALL SELECT 'message', count(*) FILTER (WHERE is_message) FROM checks
UNION ALL SELECT 'admitted', count(*) FILTER (WHERE is_message AND is_json_object AND has_domain_key AND performer_ok) FROM checks
UNION ALL SELECT 'complete', count(*) FILTER (WHERE is_message AND is_json_object AND has_domain_key AND performer_ok AND is_complete) FROM checks
UNION ALL SELECT 'valid_time', count(*) FROM pages
UNION ALL SELECT 'pages_by_id', count(*) FROM (SELECT DISTINCT page_id FROM pages)
UNION ALL SELECT 'pages_by_user', count(*) FROM (SELECT DISTINCT user_id, created_at, page_id FROM pages)
UNION ALL SELECT 'pages_by_domain', count(*) FROM (SELECT DISTINCT domain, created_at, page_id FROM pages)
UNION ALL SELECT 'pages_by_time', count(*) FROM (SELECT DISTINCT date_hour, user_id, created_at, page_id FROM pages)"""
)

FRAMES_TO_DOMAIN_HOUR_COUNTS_SQL = (
    "WITH" + FRAME_CHECKS_CTE
    + """,
stored AS (
  SELECT * FROM pages
  QUALIFY row_number() OVER (PARTITION BY date_hour, user_id, created_at, page_id ORDER BY seq DESC) = 1
)
SELECT date_hour, domain, count(*) AS count_pages FROM stored
WHERE created_at >= TIMESTAMPTZ '{start}+00' AND created_at < TIMESTAMPTZ '{end}+00'
GROUP BY date_hour, domain"""
)

FRAMES_TO_PAGE_TABLES_SQL = (
    "WITH" + FRAME_CHECKS_CTE
    + """
SELECT 'pages_by_id' AS table_name, page_id, user_id, user_name, domain, page_title, created_at,
       NULL::VARCHAR AS date_hour, NULL::BOOLEAN AS is_bot
FROM pages QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY seq DESC) = 1
UNION ALL
SELECT 'pages_by_user', page_id, user_id, user_name, domain, page_title, created_at, NULL, NULL
FROM pages QUALIFY row_number() OVER (PARTITION BY user_id, created_at, page_id ORDER BY seq DESC) = 1
UNION ALL
SELECT 'pages_by_domain', page_id, user_id, user_name, domain, page_title, created_at, NULL, NULL
FROM pages QUALIFY row_number() OVER (PARTITION BY domain, created_at, page_id ORDER BY seq DESC) = 1
UNION ALL
SELECT 'pages_by_time', page_id, user_id, user_name, domain, page_title, created_at, date_hour, is_bot
FROM pages QUALIFY row_number() OVER (PARTITION BY date_hour, user_id, created_at, page_id ORDER BY seq DESC) = 1"""
)
