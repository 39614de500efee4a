"""SQL (DuckDB dialect) stating what some jobs return, over the stored tables
registered as views under their own names. The test suite compares each job with
its statement; sums are cast to BIGINT and nulls sort first as in the jobs."""

# Stored per-batch top-10 counts added up per key.
SUMMED_LOG_COUNTS_SQL = """
SELECT 'state' AS metric, state AS key, CAST(SUM(count) AS BIGINT) AS count FROM state_batch GROUP BY state
UNION ALL
SELECT 'city_or_county', city_or_county, CAST(SUM(count) AS BIGINT) FROM city_or_county_batch GROUP BY city_or_county
"""

# Grand total of the stolen-or-unknown log, null for an empty log.
STOLEN_OR_UNKNOWN_TOTAL_SQL = "SELECT CAST(SUM(count) AS BIGINT) AS count FROM gun_stolen_batch"

# Top states and cities by summed log counts, plus the stolen-or-unknown total.
SHOW_BATCH_SQL = """
WITH s AS (SELECT state AS key, CAST(SUM(count) AS BIGINT) AS count FROM state_batch GROUP BY state),
     c AS (SELECT city_or_county AS key, CAST(SUM(count) AS BIGINT) AS count FROM city_or_county_batch
           GROUP BY city_or_county),
     r AS (SELECT 'state' AS report, key, count,
                  row_number() OVER (ORDER BY count DESC, key ASC NULLS FIRST) AS rank FROM s
           UNION ALL
           SELECT 'city_or_county', key, count,
                  row_number() OVER (ORDER BY count DESC, key ASC NULLS FIRST) FROM c)
SELECT report, CAST(rank AS INTEGER) AS rank, key, count FROM r WHERE rank <= 10
UNION ALL
SELECT 'gun_stolen', 1, CAST(NULL AS VARCHAR), CAST(SUM(count) AS BIGINT) FROM gun_stolen_batch
"""

# Top rows of the running totals as stored, plus the stolen-or-unknown total.
SHOW_ALL_SQL = """
WITH r AS (SELECT 'state' AS report, state AS key, count, time,
                  row_number() OVER (ORDER BY count DESC, state ASC NULLS FIRST, time ASC) AS rank
           FROM state_totals
           UNION ALL
           SELECT 'city_or_county', city_or_county, count, time,
                  row_number() OVER (ORDER BY count DESC, city_or_county ASC NULLS FIRST, time ASC)
           FROM city_or_county_totals)
SELECT report, CAST(rank AS INTEGER) AS rank, key, count, time FROM r WHERE rank <= 10
UNION ALL
SELECT 'gun_stolen', 1, CAST(NULL AS VARCHAR), CAST(SUM(count) AS BIGINT), CAST(NULL AS VARCHAR) FROM gun_stolen_batch
"""

# Distinct rows of each per-batch log.
DISTINCT_LOG_ROWS_SQL = """
SELECT DISTINCT 'state' AS metric, state AS key, count, time FROM state_batch
UNION ALL
SELECT DISTINCT 'city_or_county', city_or_county, count, time FROM city_or_county_batch
UNION ALL
SELECT DISTINCT 'gun_stolen', CAST(NULL AS VARCHAR), count, time FROM gun_stolen_batch
"""

# One totals row per key: the greatest count, then the greatest time.
REPAIRED_TOTALS_SQL = """
WITH r AS (SELECT 'state' AS metric, state AS key, count, time,
                  row_number() OVER (PARTITION BY state ORDER BY count DESC, time DESC) AS rn
           FROM state_totals
           UNION ALL
           SELECT 'city_or_county', city_or_county, count, time,
                  row_number() OVER (PARTITION BY city_or_county ORDER BY count DESC, time DESC)
           FROM city_or_county_totals)
SELECT metric, key, count, time FROM r WHERE rn = 1
"""

# Repaired state totals against summed state log counts.
TOTALS_VS_LOGS_SQL = """
WITH t AS (SELECT state, count FROM (
             SELECT state, count, row_number() OVER (PARTITION BY state ORDER BY count DESC, time DESC) AS rn
             FROM state_totals) WHERE rn = 1),
     g AS (SELECT state, CAST(SUM(count) AS BIGINT) AS count FROM state_batch GROUP BY state)
SELECT CASE WHEN t.count IS NOT NULL THEN t.state ELSE g.state END AS state,
       t.count AS totals_count, g.count AS logs_count, t.count - g.count AS diff
FROM t FULL OUTER JOIN g ON t.state IS NOT DISTINCT FROM g.state
"""

# The newest batch of the state log added into the distinct state totals rows.
MERGED_LATEST_BATCH_SQL = """
WITH t AS (SELECT DISTINCT state, count, time FROM state_totals),
     d AS (SELECT DISTINCT state, count, time FROM state_batch WHERE time = (SELECT MAX(time) FROM state_batch))
SELECT CASE WHEN d.count IS NOT NULL THEN d.state ELSE t.state END AS state,
       CAST(COALESCE(t.count, 0) + COALESCE(d.count, 0) AS BIGINT) AS count,
       COALESCE(d.time, t.time) AS time
FROM t FULL OUTER JOIN d ON t.state IS NOT DISTINCT FROM d.state
"""

# The state log as stored.
STATE_LOG_SQL = "SELECT state, count, time FROM state_batch"

# End of each message's hourly batch, as UTC text.
_BATCH_END = "make_timestamp((epoch_us(publish_time) // 3600000000 + 1) * 3600000000)"
BATCH_DATE_SQL = f"SELECT message_id, strftime({_BATCH_END}, '%Y-%m-%d') AS batch_date FROM feed_messages"
BATCH_HOUR_SQL = f"SELECT message_id, strftime({_BATCH_END}, '%H') AS batch_hour FROM feed_messages"
BATCH_TIME_SQL = f"SELECT message_id, strftime({_BATCH_END}, '%Y-%m-%d %H:%M:%S') AS batch_time FROM feed_messages"

# One row per distinct delivered message.
DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT message_id, publish_time, ordering_key, producer, payload FROM feed_messages
"""
