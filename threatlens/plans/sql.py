"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant runs over the stored tables registered as views under their names (session time
zone UTC) and returns the same rows as the query it is named for; tests compare the two.
"""

_CURRENT = """
WITH cur AS (
  SELECT * FROM chat_archive
  QUALIFY row_number() OVER (PARTITION BY channel, message_id ORDER BY fetched_at DESC) = 1
)"""

_ANALYSED = """
WITH analysed AS (
  SELECT *, CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
         lower(channel_name) AS channel, TRY_CAST(compound_sentiment AS DOUBLE) AS compound
  FROM scraped_batches
  WHERE regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
    AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

_HANDLES = """
stripped AS (
  SELECT link, role,
         regexp_replace(link, '^[\\s\\pZ\\x0b\\x1c-\\x1f\\x{85}]+|[\\s\\pZ\\x0b\\x1c-\\x1f\\x{85}]+$', '', 'g') AS t
  FROM initial_links
),
named AS (
  SELECT link, role,
         CASE WHEN starts_with(t, 'https://t.me/') OR starts_with(t, 'https://telegram.me/')
                THEN regexp_extract(t, '[^/]*$')
              WHEN starts_with(t, '@') THEN substr(t, 2)
              ELSE t END AS name
  FROM stripped
),
refs AS (
  SELECT link, role,
         CASE WHEN regexp_full_match(name, '[a-zA-Z][\\pL\\pN_]{3,30}[a-zA-Z\\p{Nd}]')
              THEN '@' || name END AS handle
  FROM named
)"""

LATEST_MESSAGE_VERSIONS = _CURRENT + """,
versions AS (
  SELECT channel, message_id, count(DISTINCT fetched_at) AS versions,
         count(DISTINCT coalesce('t' || text, 'n')) > 1 AS edited
  FROM chat_archive GROUP BY channel, message_id
)
SELECT c.channel, c.channel_id, c.channel_title, c.message_id, c.sender_id, c.ts, c.text,
       c.fetched_at, c.edit_ts, v.versions, v.edited
FROM cur c JOIN versions v USING (channel, message_id)
"""

NON_EMPTY_MESSAGES = _CURRENT + """
SELECT channel, message_id, text FROM cur WHERE text IS NOT NULL AND length(text) > 0
"""

COLLECTOR_RECORDS = _CURRENT + """
SELECT channel, message_id,
       CASE WHEN sender_id IS NULL OR sender_id = 0 THEN 'Unknown' ELSE CAST(sender_id AS VARCHAR) END AS sender_id,
       strftime(date_trunc('second', ts), '%Y-%m-%d %H:%M:%S') AS date,
       text AS message,
       coalesce(channel_title, CAST(channel_id AS VARCHAR)) AS channel_name,
       CAST(NULL AS VARCHAR) AS affiliated_channel
FROM cur
"""

NEWEST_TEN_PER_CHANNEL = _CURRENT + """
SELECT channel, message_id, ts, rank FROM (
  SELECT channel, message_id, ts,
         CAST(row_number() OVER (PARTITION BY channel ORDER BY ts DESC, message_id DESC) AS INTEGER) AS rank
  FROM cur) WHERE rank <= 10
"""

MESSAGES_AFTER_CURSOR = _CURRENT + """
SELECT c.channel, c.channel_id, c.channel_title, c.message_id, c.sender_id, c.ts, c.text
FROM cur c LEFT JOIN channel_cursor k ON c.channel = k.channel
WHERE k.last_ts IS NULL OR c.ts > k.last_ts
"""

MERGED_LEXICON = """
SELECT term,
       coalesce(max(valence) FILTER (WHERE layer = 'domain'), max(valence) FILTER (WHERE layer = 'base')) AS valence,
       CASE WHEN count(*) FILTER (WHERE layer = 'domain') > 0 THEN 'domain' ELSE 'base' END AS layer
FROM sentiment_terms WHERE layer IN ('domain', 'base') GROUP BY term
"""

NORMALIZED_CHANNEL_REFS = "WITH " + _HANDLES + """
SELECT link, role, handle FROM refs
"""

MESSAGES_OF_LISTED_CHANNELS = _CURRENT + ", " + _HANDLES + """
SELECT channel, message_id, ts, text FROM cur
WHERE lower(channel) IN (SELECT lower(substr(handle, 2)) FROM refs WHERE handle IS NOT NULL)
"""

UNRESOLVED_CHANNEL_LINKS = "WITH " + _HANDLES + """,
chans AS (SELECT DISTINCT lower(channel) AS key FROM chat_archive)
SELECT link, min(role) AS role,
       CASE WHEN bool_or(handle IS NULL) THEN 'invalid' ELSE 'unknown' END AS reason
FROM refs
WHERE handle IS NULL OR lower(substr(handle, 2)) NOT IN (SELECT key FROM chans)
GROUP BY link
"""

PARSED_BATCH_DATES = _ANALYSED + """
SELECT batch_file, row_no, ts FROM analysed
"""

THREAT_LEVELS_BY_PROFILE = """
WITH b AS (SELECT batch_file, row_no, TRY_CAST(compound_sentiment AS DOUBLE) AS c FROM scraped_batches)
SELECT batch_file, row_no, 'analyze' AS profile,
       CASE WHEN c IS NULL THEN NULL WHEN c <= -0.5 THEN 'High' WHEN c <= -0.2 THEN 'Medium' ELSE 'Low' END AS threat_level
FROM b
UNION ALL
SELECT batch_file, row_no, 'collect',
       CASE WHEN c IS NULL THEN NULL WHEN c <= -0.5 THEN 'High' WHEN c < -0.2 THEN 'Medium' ELSE 'Low' END
FROM b
"""

INDICATOR_CONFIDENCE = """
SELECT batch_file, row_no,
       CAST(CASE WHEN c <= -0.5 THEN 85 WHEN c <= -0.2 THEN 65 ELSE 45 END AS INTEGER) AS confidence
FROM (SELECT batch_file, row_no, TRY_CAST(compound_sentiment AS DOUBLE) AS c FROM scraped_batches)
"""

STORED_IOC_OCCURRENCES = """
WITH l AS (
  SELECT batch_file, row_no, list_concat(
    list_transform(list_filter(coalesce(string_split(urls, ','), []), lambda x: x <> ''),
                   lambda x: {'t': 'url', 'v': x}),
    list_transform(list_filter(coalesce(string_split(ip_addresses, ','), []), lambda x: x <> ''),
                   lambda x: {'t': CASE WHEN contains(x, ':') THEN 'ipv6' ELSE 'ipv4' END, 'v': x}),
    list_transform(list_filter(coalesce(string_split(hashes, ','), []), lambda x: x <> ''),
                   lambda x: {'t': CASE length(x) WHEN 32 THEN 'md5' WHEN 40 THEN 'sha1' ELSE 'sha256' END, 'v': x})
  ) AS items
  FROM scraped_batches
)
SELECT batch_file, row_no, CAST(i - 1 AS INTEGER) AS pos, items[i].t AS ioc_type, items[i].v AS value
FROM l, LATERAL range(1, len(items) + 1) AS r(i)
"""

CORPUS_SUMMARY_BY_PROFILE = _ANALYSED + """,
all_dates AS (
  SELECT *, CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                 THEN CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS ts
  FROM scraped_batches
)
SELECT 'collect' AS profile, count(*) AS total_messages, count(DISTINCT channel_name) AS unique_channels,
       strftime(min(ts), '%Y-%m-%d %H:%M:%S') AS date_start, strftime(max(ts), '%Y-%m-%d %H:%M:%S') AS date_end
FROM all_dates
UNION ALL
SELECT 'analyze', count(*), count(DISTINCT channel),
       coalesce(strftime(min(ts), '%Y-%m-%d'), 'Unknown'), coalesce(strftime(max(ts), '%Y-%m-%d'), 'Unknown')
FROM analysed
"""

THREAT_LEVEL_COUNTS_BY_PROFILE = """
WITH b AS (SELECT TRY_CAST(compound_sentiment AS DOUBLE) AS c FROM scraped_batches)
SELECT 'collect' AS profile, count(*) FILTER (WHERE c <= -0.5) AS high,
       count(*) FILTER (WHERE c > -0.5 AND c < -0.2) AS medium, count(*) FILTER (WHERE c >= -0.2) AS low
FROM b
UNION ALL
SELECT 'analyze', count(*) FILTER (WHERE c <= -0.5), count(*) FILTER (WHERE c > -0.5 AND c <= -0.2),
       count(*) FILTER (WHERE c > -0.2)
FROM b
"""

CHANNEL_ACTIVITY_SPAN = _ANALYSED + """
SELECT channel_name, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS messages
FROM analysed WHERE channel_name IS NOT NULL GROUP BY channel_name
"""

DAILY_MEAN_COMPOUND = _ANALYSED + """
SELECT CAST(ts AS DATE) AS day, avg(compound) AS avg_compound FROM analysed GROUP BY 1
"""

DAILY_THREAT_LEVELS = _ANALYSED + """
SELECT CAST(ts AS DATE) AS day,
       count(*) FILTER (WHERE compound <= -0.5) AS high,
       count(*) FILTER (WHERE compound > -0.5 AND compound <= -0.2) AS medium,
       count(*) FILTER (WHERE compound > -0.2) AS low,
       count(*) FILTER (WHERE compound IS NULL) AS unscored
FROM analysed GROUP BY 1
"""

TOP_TEN_CHANNELS = _ANALYSED + """
SELECT channel AS channel_name, messages,
       CAST(row_number() OVER (ORDER BY messages DESC, channel ASC) AS INTEGER) AS rank
FROM (SELECT channel, count(*) AS messages FROM analysed WHERE channel IS NOT NULL GROUP BY channel)
ORDER BY messages DESC, channel ASC LIMIT 10
"""

COLLECTION_REPORT = """
WITH b AS (
  SELECT *, TRY_CAST(compound_sentiment AS DOUBLE) AS c,
         CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS ts
  FROM scraped_batches
)
SELECT count(*) AS total_messages, count(DISTINCT channel_name) AS unique_channels,
       strftime(min(ts), '%Y-%m-%d %H:%M:%S') AS date_start, strftime(max(ts), '%Y-%m-%d %H:%M:%S') AS date_end,
       count(*) FILTER (WHERE c <= -0.5) AS high, count(*) FILTER (WHERE c > -0.5 AND c < -0.2) AS medium,
       count(*) FILTER (WHERE c >= -0.2) AS low,
       coalesce(sum(CASE WHEN urls IS NULL OR urls = '' THEN 0 ELSE length(urls) - length(replace(urls, ',', '')) + 1 END), 0) AS total_urls,
       coalesce(sum(CASE WHEN ip_addresses IS NULL OR ip_addresses = '' THEN 0 ELSE length(ip_addresses) - length(replace(ip_addresses, ',', '')) + 1 END), 0) AS total_ips,
       coalesce(sum(CASE WHEN hashes IS NULL OR hashes = '' THEN 0 ELSE length(hashes) - length(replace(hashes, ',', '')) + 1 END), 0) AS total_hashes
FROM b HAVING count(*) > 0
"""

ALL_BATCH_ROWS = """
SELECT batch_file, row_no, sender_id, date, message, sentiment, compound_sentiment, channel_name,
       affiliated_channel, urls, ip_addresses, hashes
FROM scraped_batches
"""

BATCH_ROWS_WITH_REQUIRED_COLUMNS = """
SELECT batch_file, row_no, sender_id, CAST(NULL AS VARCHAR) AS date, message, sentiment,
       compound_sentiment, channel_name, CAST(NULL AS VARCHAR) AS affiliated_channel, urls,
       ip_addresses, hashes
FROM scraped_batches
"""

BATCH_ROWS_AS_READ_FROM_CSV = """
SELECT batch_file, row_no, nullif(sender_id, '') AS sender_id, nullif(date, '') AS date,
       nullif(message, '') AS message, nullif(sentiment, '') AS sentiment,
       nullif(compound_sentiment, '') AS compound_sentiment, nullif(channel_name, '') AS channel_name,
       nullif(affiliated_channel, '') AS affiliated_channel, nullif(urls, '') AS urls,
       nullif(ip_addresses, '') AS ip_addresses, nullif(hashes, '') AS hashes
FROM scraped_batches
"""

KEYWORD_HIT_COUNTS = _CURRENT + """,
kw AS (SELECT DISTINCT lower(keyword) AS keyword FROM watch_keywords WHERE keyword IS NOT NULL),
hits AS (SELECT k.keyword, c.channel, c.ts FROM kw k JOIN cur c ON contains(lower(c.text), k.keyword))
SELECT k.keyword, count(h.channel) AS messages, count(DISTINCT h.channel) AS channels, min(h.ts) AS first_hit
FROM kw k LEFT JOIN hits h USING (keyword) GROUP BY k.keyword
"""

MATCHED_KEYWORDS = _CURRENT + """,
kw AS (SELECT DISTINCT lower(keyword) AS keyword FROM watch_keywords WHERE keyword IS NOT NULL)
SELECT c.channel, c.message_id, list_sort(list(k.keyword)) AS matched
FROM cur c JOIN kw k ON contains(lower(c.text), k.keyword)
GROUP BY c.channel, c.message_id
"""

ENRICHED_ROWS_AS_STORED = """
SELECT batch_file, row_no, sender_id,
       CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
            THEN CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS ts,
       message, channel_name, affiliated_channel, TRY_CAST(compound_sentiment AS DOUBLE) AS compound_sentiment,
       list_filter(coalesce(string_split(urls, ','), []), lambda x: x <> '') AS urls,
       list_filter(coalesce(string_split(ip_addresses, ','), []), lambda x: x <> '') AS ips,
       list_filter(coalesce(string_split(hashes, ','), []), lambda x: x <> '') AS hashes
FROM scraped_batches
"""
