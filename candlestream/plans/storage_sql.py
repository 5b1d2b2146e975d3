"""SQL statements (DuckDB dialect) of what the storage jobs return, over views named like the Parquet tables."""

# Rows that are new or differ from the row before them in a value other than the batch and the processing clock.
ASSET_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT * FROM asset_batches),
p AS (
  SELECT *, lag(asset_name) OVER w AS previous_asset_name, row_number() OVER w AS place,
         lag({'a': asset_name, 'b': open, 'c': high, 'd': low, 'e': close, 'f': volume, 'g': quote_volume, 'h': trades,
              'i': is_closed, 'j': "timestamp", 'k': close_time, 'l': collected_at}) OVER w AS before
  FROM r WINDOW w AS (PARTITION BY id ORDER BY batch_id)
)
SELECT id, batch_id, CASE WHEN place = 1 THEN 'insert' ELSE 'update' END AS change, previous_asset_name, asset_name,
       open, high, low, close, volume, quote_volume, trades, is_closed, "timestamp", close_time, collected_at
FROM p
WHERE place = 1 OR before.a IS DISTINCT FROM asset_name OR before.b IS DISTINCT FROM open
   OR before.c IS DISTINCT FROM high OR before.d IS DISTINCT FROM low OR before.e IS DISTINCT FROM close
   OR before.f IS DISTINCT FROM volume OR before.g IS DISTINCT FROM quote_volume OR before.h IS DISTINCT FROM trades
   OR before.i IS DISTINCT FROM is_closed OR before.j IS DISTINCT FROM "timestamp"
   OR before.k IS DISTINCT FROM close_time OR before.l IS DISTINCT FROM collected_at
"""

LOST_MESSAGES_SQL = """
WITH m AS (SELECT msg_partition, msg_offset, min(broker_time) AS sent FROM asset_messages GROUP BY ALL),
g AS (SELECT *, msg_offset - row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS run FROM m),
r AS (
  SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
         arg_min(sent, msg_offset) AS first_time, arg_max(sent, msg_offset) AS last_time
  FROM g GROUP BY msg_partition, run
)
SELECT *, coalesce(first_offset - 1 - lag(last_offset) OVER (PARTITION BY msg_partition ORDER BY first_offset), 0)
            AS missing_before
FROM r
"""

LIVE_HOUR_RANGE_SQL = """
SELECT asset_name, min(close) AS low_price, max(close) AS high_price, count(*) AS updates
FROM asset_updates
WHERE isfinite(close) AND collected_at >= (SELECT max(collected_at) - INTERVAL 1 HOUR FROM asset_updates)
GROUP BY asset_name
"""

STORAGE_SQL = {
    "asset_changes": ASSET_CHANGES_SQL,
    "lost_messages": LOST_MESSAGES_SQL,
    "live_hour_range": LIVE_HOUR_RANGE_SQL,
}
