"""SQL statements (DuckDB dialect) of the report results that plain SQL can state.

Each constant reads the table ``asset_updates`` registered as a view and returns the same rows and columns as the
job of the same name in ``candlestream.plans.reports``. Tests run both and compare; the SQL is written for clarity,
not speed, so it stays an independent statement of the result.
"""

# The final update of each candle by recency: is_closed, trades, collected_at, id, NULL lowest in each.
FINAL_CANDLES_SQL = """
SELECT asset_name, "timestamp", id, open, high, low, close, volume, quote_volume, trades, is_closed,
       close_time, collected_at, updates
FROM (
  SELECT *,
         count(*) OVER (PARTITION BY asset_name, "timestamp") AS updates,
         row_number() OVER (PARTITION BY asset_name, "timestamp"
                            ORDER BY is_closed DESC NULLS LAST, trades DESC NULLS LAST,
                                     collected_at DESC NULLS LAST, id DESC NULLS LAST) AS rn
  FROM asset_updates
  WHERE "timestamp" IS NOT NULL
) WHERE rn = 1
"""

CLOSED_CANDLES_SQL = """
SELECT asset_name, "timestamp", id, open, high, low, close, volume, quote_volume, trades, close_time, collected_at
FROM (
  SELECT *,
         row_number() OVER (PARTITION BY asset_name, "timestamp"
                            ORDER BY trades DESC NULLS LAST, collected_at DESC NULLS LAST, id DESC NULLS LAST) AS rn
  FROM asset_updates
  WHERE "timestamp" IS NOT NULL AND is_closed
) WHERE rn = 1
"""

CANDLE_VOLUME_TOTALS_SQL = f"""
WITH fc AS ({FINAL_CANDLES_SQL})
SELECT asset_name, count(*) AS candles, sum(volume::DOUBLE) AS volume, sum(quote_volume::DOUBLE) AS quote_volume,
       sum(trades)::BIGINT AS trades, min("timestamp") AS first_candle, max("timestamp") AS last_candle
FROM fc GROUP BY asset_name
"""


def rollup_sql(seconds: int) -> str:
    """Final candles combined into UTC buckets of ``seconds``, aligned to the epoch."""
    return f"""
WITH fc AS ({FINAL_CANDLES_SQL}),
b AS (SELECT *, to_timestamp((epoch_us("timestamp") // {seconds * 1_000_000}) * {seconds}) AS bucket FROM fc)
SELECT asset_name, bucket,
       arg_min(open, "timestamp") FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, "timestamp") FILTER (WHERE close IS NOT NULL) AS close,
       sum(volume::DOUBLE) AS volume, sum(quote_volume::DOUBLE) AS quote_volume, sum(trades)::BIGINT AS trades,
       count(*) AS candles, count(*) FILTER (WHERE is_closed) AS closed
FROM b GROUP BY asset_name, bucket
"""


CANDLES_5M_SQL = rollup_sql(300)
CANDLES_HOURLY_SQL = rollup_sql(3600)
CANDLES_DAILY_SQL = rollup_sql(86400)

PRICE_SERIES_SQL = """
SELECT id, asset_name, close AS asset_price, collected_at FROM asset_updates
"""

# The priced update of greatest recency per asset: timestamp, is_closed, trades, collected_at, id.
LATEST_PRICE_SQL = """
SELECT asset_name, close AS asset_price, collected_at
FROM (
  SELECT *,
         row_number() OVER (PARTITION BY asset_name
                            ORDER BY "timestamp" DESC NULLS LAST, is_closed DESC NULLS LAST, trades DESC NULLS LAST,
                                     collected_at DESC NULLS LAST, id DESC NULLS LAST) AS rn
  FROM asset_updates
  WHERE close IS NOT NULL
) WHERE rn = 1
"""

ASSET_DISTRIBUTION_SQL = f"""
WITH lp AS ({LATEST_PRICE_SQL}),
total AS (SELECT sum(asset_price::DECIMAL(38, 12)) AS s FROM lp WHERE NOT isnan(asset_price))
SELECT asset_name, asset_price,
       CASE WHEN (SELECT count(*) FROM lp WHERE isnan(asset_price)) > 0 THEN 'NaN'::DOUBLE
            WHEN (SELECT s FROM total) = 0 THEN NULL
            ELSE asset_price::DOUBLE / (SELECT s FROM total)::DOUBLE END AS share
FROM lp
"""

# Repeated updates: equal in every column but id and consumed_at (NULL equals NULL); the smallest id stays.
DEDUP_UPDATES_SQL = """
SELECT id, asset_name, open, high, low, close, volume, quote_volume, trades, is_closed, "timestamp", close_time,
       collected_at, consumed_at
FROM (
  SELECT *,
         row_number() OVER (PARTITION BY asset_name, open, high, low, close, volume, quote_volume, trades, is_closed,
                                         "timestamp", close_time, collected_at
                            ORDER BY id) AS rn
  FROM asset_updates
) WHERE rn = 1
"""


def _hour(col: str) -> str:
    return f'to_timestamp((epoch_us({col}) // 3600000000) * 3600)'


TRADING_ACTIVITY_SQL = f"""
WITH fc AS ({FINAL_CANDLES_SQL}),
u AS (
  SELECT asset_name, {_hour('"timestamp"')} AS bucket, count(*) AS updates, count(DISTINCT "timestamp") AS candles,
         count(DISTINCT "timestamp") FILTER (WHERE is_closed) AS closed_candles
  FROM asset_updates WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
),
t AS (SELECT asset_name, {_hour('"timestamp"')} AS bucket, coalesce(sum(trades), 0)::BIGINT AS trades FROM fc GROUP BY 1, 2)
SELECT u.asset_name, u.bucket, u.updates, u.candles, u.closed_candles, t.trades
FROM u JOIN t ON u.asset_name = t.asset_name AND u.bucket = t.bucket
"""

VWAP_HOURLY_SQL = f"""
WITH fc AS ({FINAL_CANDLES_SQL}),
s AS (
  SELECT asset_name, {_hour('"timestamp"')} AS bucket,
         sum(volume::DOUBLE) FILTER (WHERE volume IS NOT NULL AND quote_volume IS NOT NULL) AS volume,
         sum(quote_volume::DOUBLE) FILTER (WHERE volume IS NOT NULL AND quote_volume IS NOT NULL) AS quote_volume,
         count(*) FILTER (WHERE volume IS NOT NULL AND quote_volume IS NOT NULL) AS candles
  FROM fc GROUP BY 1, 2
)
SELECT asset_name, bucket, volume, quote_volume, CASE WHEN volume <> 0 THEN quote_volume / volume END AS vwap, candles
FROM s
"""

CANDLE_UPDATE_COUNTS_SQL = """
WITH c AS (
  SELECT asset_name, "timestamp", count(*) AS n, bool_or(coalesce(is_closed, false)) AS closed
  FROM asset_updates WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
)
SELECT asset_name, count(*) AS candles, sum(n)::BIGINT AS updates, max(n) AS max_updates,
       sum(n)::DOUBLE / count(*) AS avg_updates, count(*) FILTER (WHERE closed) AS closed_candles,
       count(*) - count(*) FILTER (WHERE closed) AS never_closed
FROM c GROUP BY asset_name
"""

# Each final candle against the previous final candle of its asset, whatever the gap.
CANDLE_RETURNS_SQL = f"""
WITH fc AS ({FINAL_CANDLES_SQL}),
l AS (
  SELECT asset_name, "timestamp", close, lag(close) OVER w AS prev_close, lag("timestamp") OVER w AS prev_time
  FROM fc WINDOW w AS (PARTITION BY asset_name ORDER BY "timestamp")
)
SELECT asset_name, "timestamp", close, prev_close,
       CASE WHEN close > 0 AND prev_close > 0 AND NOT isnan(close) AND NOT isnan(prev_close)
            THEN close::DOUBLE / prev_close::DOUBLE - 1 END AS simple_return,
       CASE WHEN close > 0 AND prev_close > 0 AND NOT isnan(close) AND NOT isnan(prev_close)
            THEN ln(close::DOUBLE / prev_close::DOUBLE) END AS log_return,
       ((epoch_us("timestamp") - epoch_us(prev_time)) // 60000000)::BIGINT AS gap_minutes
FROM l
"""

MOVING_AVERAGE_CLOSE_SQL = f"""
WITH fc AS ({FINAL_CANDLES_SQL})
SELECT asset_name, "timestamp", close, avg(close::DOUBLE) OVER w AS sma_20, (count(close) OVER w)::INT AS n
FROM fc WINDOW w AS (PARTITION BY asset_name ORDER BY "timestamp" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

ROLLING_VOLATILITY_SQL = f"""
WITH r AS ({CANDLE_RETURNS_SQL})
SELECT asset_name, "timestamp",
       CASE WHEN count(log_return) OVER w >= 2 THEN stddev_samp(log_return) OVER w END AS vol_60,
       (count(log_return) OVER w)::INT AS n
FROM r WINDOW w AS (PARTITION BY asset_name ORDER BY "timestamp" ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
"""

# Updates collected more than an hour after their candle closed.
LATE_UPDATES_SQL = """
SELECT id, asset_name, "timestamp", close_time, collected_at,
       ((epoch_us(collected_at) - epoch_us(close_time)) // 1000000)::BIGINT AS delay_seconds
FROM asset_updates
WHERE collected_at IS NOT NULL AND close_time IS NOT NULL
  AND epoch_us(collected_at) > epoch_us(close_time) + 3600000000
"""

DUPLICATE_UPDATES_SQL = """
SELECT id, group_first_id, copies
FROM (
  SELECT id, min(id) OVER g AS group_first_id, count(*) OVER g AS copies
  FROM asset_updates
  WINDOW g AS (PARTITION BY asset_name, open, high, low, close, volume, quote_volume, trades, is_closed, "timestamp",
                            close_time, collected_at)
) WHERE copies >= 2
"""

PRICE_JUMPS_SQL = f"""
WITH fc AS ({FINAL_CANDLES_SQL}),
l AS (SELECT asset_name, "timestamp", open, lag(close) OVER (PARTITION BY asset_name ORDER BY "timestamp") AS prev_close
      FROM fc)
SELECT asset_name, "timestamp", prev_close, open, open::DOUBLE / prev_close::DOUBLE - 1 AS jump
FROM l
WHERE open IS NOT NULL AND NOT isnan(open) AND NOT isnan(prev_close) AND prev_close > 0
  AND abs(open::DOUBLE / prev_close::DOUBLE - 1) > 0.01
"""

MISSING_CANDLES_SQL = f"""
WITH fc AS ({FINAL_CANDLES_SQL}),
l AS (SELECT asset_name, "timestamp" AS t, lag("timestamp") OVER (PARTITION BY asset_name ORDER BY "timestamp") AS p
      FROM fc)
SELECT asset_name, p + INTERVAL 60 SECOND AS gap_start, t - INTERVAL 60 SECOND AS gap_end,
       ((epoch_us(t) - epoch_us(p)) // 60000000 - 1)::BIGINT AS missing
FROM l
WHERE epoch_us(t) - epoch_us(p) >= 120000000
"""

TOP_MOVERS_DAILY_SQL = f"""
WITH d AS ({CANDLES_DAILY_SQL}),
r AS (SELECT bucket AS day, asset_name, close::DOUBLE / open::DOUBLE - 1 AS daily_return
      FROM d WHERE close IS NOT NULL AND open IS NOT NULL AND open <> 0)
SELECT day, rank, asset_name, daily_return
FROM (SELECT *, (row_number() OVER (PARTITION BY day ORDER BY daily_return DESC, asset_name ASC))::INTEGER AS rank
      FROM r)
WHERE rank <= 5
"""

TOP_VOLUME_DAILY_SQL = f"""
WITH d AS ({CANDLES_DAILY_SQL})
SELECT day, rank, asset_name, quote_volume
FROM (SELECT bucket AS day, asset_name, quote_volume,
             (row_number() OVER (PARTITION BY bucket ORDER BY quote_volume DESC, asset_name ASC))::INTEGER AS rank
      FROM d WHERE quote_volume IS NOT NULL)
WHERE rank <= 10
"""

# The priced update of greatest recency over all assets.
LATEST_ROW_SQL = """
SELECT id, asset_name, close AS asset_price, collected_at
FROM asset_updates
WHERE close IS NOT NULL
ORDER BY "timestamp" DESC NULLS LAST, is_closed DESC NULLS LAST, trades DESC NULLS LAST,
         collected_at DESC NULLS LAST, id DESC NULLS LAST
LIMIT 1
"""

# Assets whose last collected update is more than 15 minutes older than the newest one in the table.
STALE_ASSETS_SQL = """
WITH now AS (SELECT max(collected_at) AS t FROM asset_updates),
last AS (SELECT asset_name, max(collected_at) AS last_collected_at FROM asset_updates
         WHERE collected_at IS NOT NULL GROUP BY asset_name)
SELECT asset_name, last_collected_at,
       ((epoch_us(now.t) - epoch_us(last_collected_at)) // 60000000)::BIGINT AS minutes_stale
FROM last, now
WHERE epoch_us(last_collected_at) < epoch_us(now.t) - 900000000
"""

INGEST_THROUGHPUT_SQL = """
SELECT to_timestamp((epoch_us(consumed_at) // 60000000) * 60) AS minute,
       count(*) AS updates, count(DISTINCT asset_name) AS assets,
       count(*) FILTER (WHERE epoch_us(collected_at) < epoch_us(consumed_at) - 3600000000) AS late
FROM asset_updates
GROUP BY 1
"""

# One row per update and broken rule. DuckDB orders NaN above every number, so each comparison first rules NaN out.
CANDLE_SANITY_CHECK_SQL = """
WITH u AS (SELECT * FROM asset_updates),
rules AS (
  SELECT id, asset_name, 'missing_price' AS rule FROM u WHERE close IS NULL OR "timestamp" IS NULL
  UNION ALL
  SELECT id, asset_name, 'range' FROM u
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND ((NOT isnan(low) AND NOT isnan(high) AND low > high)
      OR (NOT isnan(low) AND NOT isnan(open) AND open < low)
      OR (NOT isnan(open) AND NOT isnan(high) AND open > high)
      OR (NOT isnan(low) AND NOT isnan(close) AND close < low)
      OR (NOT isnan(close) AND NOT isnan(high) AND close > high))
  UNION ALL
  SELECT id, asset_name, 'negative' FROM u
  WHERE (NOT isnan(volume) AND volume < 0) OR (NOT isnan(quote_volume) AND quote_volume < 0) OR trades < 0
  UNION ALL
  SELECT id, asset_name, 'close_time' FROM u
  WHERE close_time IS NOT NULL AND "timestamp" IS NOT NULL AND epoch_us(close_time) <> epoch_us("timestamp") + 59000000
  UNION ALL
  SELECT id, asset_name, 'late' FROM u
  WHERE collected_at IS NOT NULL AND close_time IS NOT NULL
    AND epoch_us(collected_at) > epoch_us(close_time) + 3600000000
)
SELECT id, rule, asset_name FROM rules
"""

ASSET_LOOKUP_SQL = """
SELECT * FROM asset_updates WHERE asset_name = 'bitcoin'
"""

# Times as UTC text 'yyyy-MM-dd HH:mm:ss' with fractions of a second cut.
TEXT_TIME_LAYOUT_SQL = """
SELECT id, asset_name, open, high, low, close, volume, quote_volume, trades, is_closed,
       strftime("timestamp"::TIMESTAMP, '%Y-%m-%d %H:%M:%S') AS "timestamp",
       strftime(close_time::TIMESTAMP, '%Y-%m-%d %H:%M:%S') AS close_time,
       strftime(collected_at::TIMESTAMP, '%Y-%m-%d %H:%M:%S') AS collected_at,
       strftime(consumed_at::TIMESTAMP, '%Y-%m-%d %H:%M:%S') AS consumed_at
FROM asset_updates
"""

SAMPLE_OHLC_SQL = """
SELECT id, asset_name, open, high, low, close FROM asset_updates ORDER BY id LIMIT 5
"""

SAMPLE_ROWS_SQL = """
SELECT * FROM asset_updates ORDER BY id LIMIT 10
"""

# The price series over the hour up to the newest collected_at, both ends included.
RECENT_PRICES_SQL = """
SELECT id, asset_name, close AS asset_price, collected_at
FROM asset_updates, (SELECT max(collected_at) AS t FROM asset_updates) now
WHERE epoch_us(collected_at) BETWEEN epoch_us(now.t) - 3600000000 AND epoch_us(now.t)
"""

# 24-hour ticker as of the newest collected_at: prices by recency, range of closes and volume of final candles.
PRICE_CHANGE_24H_SQL = f"""
WITH now AS (SELECT max(collected_at) AS t FROM asset_updates),
u AS (SELECT a.*, epoch_us(a.collected_at) AS c_us, epoch_us(now.t) AS now_us
      FROM asset_updates a, now WHERE a.close IS NOT NULL),
ranked AS (
  SELECT asset_name, close, c_us, now_us,
         row_number() OVER (PARTITION BY asset_name, c_us <= now_us
                            ORDER BY "timestamp" DESC NULLS LAST, is_closed DESC NULLS LAST, trades DESC NULLS LAST,
                                     collected_at DESC NULLS LAST, id DESC NULLS LAST) AS rn_now,
         row_number() OVER (PARTITION BY asset_name, c_us <= now_us - 86400000000
                            ORDER BY "timestamp" DESC NULLS LAST, is_closed DESC NULLS LAST, trades DESC NULLS LAST,
                                     collected_at DESC NULLS LAST, id DESC NULLS LAST) AS rn_day
  FROM u
),
last AS (SELECT asset_name, close AS last_price FROM ranked WHERE c_us <= now_us AND rn_now = 1),
opening AS (SELECT asset_name, close AS open_price FROM ranked WHERE c_us <= now_us - 86400000000 AND rn_day = 1),
rng AS (SELECT asset_name, max(close) AS high_24h, min(close) AS low_24h FROM u
        WHERE c_us > now_us - 86400000000 AND c_us <= now_us GROUP BY asset_name),
fc AS ({FINAL_CANDLES_SQL}),
vol AS (SELECT asset_name, sum(volume::DOUBLE) AS volume_24h FROM fc, now
        WHERE epoch_us("timestamp") > epoch_us(now.t) - 86400000000 AND epoch_us("timestamp") <= epoch_us(now.t)
        GROUP BY asset_name)
SELECT last.asset_name, last_price, open_price,
       CASE WHEN open_price IS NULL OR open_price = 0 THEN NULL
            ELSE 100 * (last_price::DOUBLE / open_price::DOUBLE - 1) END AS change_pct,
       high_24h, low_24h, volume_24h
FROM last LEFT JOIN opening USING (asset_name) LEFT JOIN rng USING (asset_name) LEFT JOIN vol USING (asset_name)
"""

# Every minute of each asset's span of final candles; missing minutes repeat the last known close.
FILLED_MINUTE_CANDLES_SQL = f"""
WITH fc AS ({FINAL_CANDLES_SQL}),
l AS (
  SELECT asset_name, "timestamp", open, high, low, close, volume, trades,
         last_value(close IGNORE NULLS) OVER (PARTITION BY asset_name ORDER BY "timestamp"
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS known,
         lead("timestamp") OVER (PARTITION BY asset_name ORDER BY "timestamp") AS nxt
  FROM fc
)
SELECT asset_name, "timestamp"::TIMESTAMP AS minute, open, high, low, close, volume, trades, false AS is_filled FROM l
UNION ALL
SELECT asset_name, m AS minute, known, known, known, known, 0::FLOAT, 0::INTEGER, true
FROM (SELECT asset_name, known,
             unnest(generate_series("timestamp"::TIMESTAMP + INTERVAL 60 SECOND, nxt::TIMESTAMP - INTERVAL 60 SECOND,
                                    INTERVAL 60 SECOND)) AS m
      FROM l WHERE epoch_us(nxt) - epoch_us("timestamp") > 60000000)
"""

# 1000 equal chart columns over all collection times; whole microseconds, so no column border is rounded.
CHART_PRICES_SQL = """
WITH p AS (SELECT min(collected_at) AS s, max(collected_at) AS e FROM asset_updates),
r AS (
  SELECT asset_name, close, collected_at,
         CASE WHEN s = e THEN 0
              ELSE least(999, 1000 * (epoch_us(collected_at) - epoch_us(s)) // (epoch_us(e) - epoch_us(s))) END::INT AS bar,
         row_number() OVER (ORDER BY collected_at, "timestamp" NULLS FIRST, is_closed NULLS FIRST, trades NULLS FIRST,
                            id) AS place
  FROM asset_updates, p WHERE isfinite(close) AND collected_at IS NOT NULL
)
SELECT asset_name, bar, arg_min(close, place) AS first_price, arg_min(collected_at, place) AS first_at,
       arg_max(close, place) AS last_price, arg_max(collected_at, place) AS last_at,
       min(close) AS low_price, min(collected_at) FILTER (WHERE close = low) AS low_at,
       max(close) AS high_price, min(collected_at) FILTER (WHERE close = high) AS high_at, count(*) AS updates
FROM (SELECT *, min(close) OVER w AS low, max(close) OVER w AS high FROM r WINDOW w AS (PARTITION BY asset_name, bar))
GROUP BY asset_name, bar
"""

# What each update's candle grew by since the update before it, per price level.
VOLUME_PROFILE_SQL = """
WITH u AS (
  SELECT asset_name, close::DOUBLE AS close,
         volume::DOUBLE - coalesce(lag(volume::DOUBLE) OVER (
             PARTITION BY asset_name, "timestamp" ORDER BY volume, collected_at NULLS FIRST, id), 0) AS traded
  FROM asset_updates WHERE "timestamp" IS NOT NULL AND isfinite(close) AND isfinite(volume) AND volume >= 0
),
r AS (SELECT *, min(close) OVER w AS low, max(close) OVER w AS high FROM u WINDOW w AS (PARTITION BY asset_name))
SELECT asset_name,
       CASE WHEN low = high THEN 0 WHEN close = high THEN 49
            ELSE floor(50 * (close - low) / (high - low)) END::INT AS level,
       min(close)::FLOAT AS low_price, max(close)::FLOAT AS high_price, sum(traded) AS volume
FROM r GROUP BY asset_name, level
"""

PRICES_IN_BITCOIN_SQL = f"""
WITH c AS (SELECT asset_name, "timestamp", close FROM ({FINAL_CANDLES_SQL}) WHERE isfinite(close) AND close > 0)
SELECT o.asset_name, o."timestamp", o.close, b."timestamp" AS base_timestamp,
       o.close::DOUBLE / b.close::DOUBLE AS price_in_base
FROM (FROM c WHERE asset_name <> 'bitcoin') o
ASOF LEFT JOIN (FROM c WHERE asset_name = 'bitcoin') b ON o."timestamp" >= b."timestamp"
"""


REPORT_SQL = {
    "final_candles": FINAL_CANDLES_SQL,
    "closed_candles": CLOSED_CANDLES_SQL,
    "candle_volume_totals": CANDLE_VOLUME_TOTALS_SQL,
    "candles_5m": CANDLES_5M_SQL,
    "candles_hourly": CANDLES_HOURLY_SQL,
    "candles_daily": CANDLES_DAILY_SQL,
    "price_series": PRICE_SERIES_SQL,
    "latest_price": LATEST_PRICE_SQL,
    "asset_distribution": ASSET_DISTRIBUTION_SQL,
    "dedup_updates": DEDUP_UPDATES_SQL,
    "trading_activity": TRADING_ACTIVITY_SQL,
    "vwap_hourly": VWAP_HOURLY_SQL,
    "candle_update_counts": CANDLE_UPDATE_COUNTS_SQL,
    "candle_returns": CANDLE_RETURNS_SQL,
    "moving_average_close": MOVING_AVERAGE_CLOSE_SQL,
    "rolling_volatility": ROLLING_VOLATILITY_SQL,
    "late_updates": LATE_UPDATES_SQL,
    "duplicate_updates": DUPLICATE_UPDATES_SQL,
    "price_jumps": PRICE_JUMPS_SQL,
    "missing_candles": MISSING_CANDLES_SQL,
    "top_movers_daily": TOP_MOVERS_DAILY_SQL,
    "top_volume_daily": TOP_VOLUME_DAILY_SQL,
    "latest_row": LATEST_ROW_SQL,
    "stale_assets": STALE_ASSETS_SQL,
    "ingest_throughput": INGEST_THROUGHPUT_SQL,
    "candle_sanity_check": CANDLE_SANITY_CHECK_SQL,
    "asset_lookup": ASSET_LOOKUP_SQL,
    "text_time_layout": TEXT_TIME_LAYOUT_SQL,
    "sample_ohlc": SAMPLE_OHLC_SQL,
    "sample_rows": SAMPLE_ROWS_SQL,
    "recent_prices": RECENT_PRICES_SQL,
    "price_change_24h": PRICE_CHANGE_24H_SQL,
    "filled_minute_candles": FILLED_MINUTE_CANDLES_SQL,
    "chart_prices": CHART_PRICES_SQL,
    "volume_profile": VOLUME_PROFILE_SQL,
    "prices_in_bitcoin": PRICES_IN_BITCOIN_SQL,
}
