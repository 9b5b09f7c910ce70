"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant is a complete query over the landed tables registered as views
under their own names. The tests run them in DuckDB and compare with the Spark
jobs. Money and ratios are rounded as the jobs report them.
"""

from __future__ import annotations

# Deduplicated bars: latest landing per bar, NaN as NULL, epoch ms as UTC timestamps.
# NaN is recognised as "not finite and not infinite", which holds for every NaN bit pattern.
_BARS = """
bars AS (
  SELECT symbol, interval, make_timestamp(open_time * 1000) AS open_time,
         CASE WHEN NOT isfinite(open) AND NOT isinf(open) THEN NULL ELSE open END AS open,
         CASE WHEN NOT isfinite(high) AND NOT isinf(high) THEN NULL ELSE high END AS high,
         CASE WHEN NOT isfinite(low) AND NOT isinf(low) THEN NULL ELSE low END AS low,
         CASE WHEN NOT isfinite(close) AND NOT isinf(close) THEN NULL ELSE close END AS close,
         CASE WHEN NOT isfinite(volume) AND NOT isinf(volume) THEN NULL ELSE volume END AS volume
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, interval, open_time
                                 ORDER BY landed_at DESC, page_id DESC) AS _pick
    FROM klines
  ) WHERE _pick = 1
)"""

NORMALIZED_KLINES = """
SELECT symbol, interval, make_timestamp(open_time * 1000) AS open_time,
       CASE WHEN NOT isfinite(open) AND NOT isinf(open) THEN NULL ELSE open END AS open,
       CASE WHEN NOT isfinite(high) AND NOT isinf(high) THEN NULL ELSE high END AS high,
       CASE WHEN NOT isfinite(low) AND NOT isinf(low) THEN NULL ELSE low END AS low,
       CASE WHEN NOT isfinite(close) AND NOT isinf(close) THEN NULL ELSE close END AS close,
       CASE WHEN NOT isfinite(volume) AND NOT isinf(volume) THEN NULL ELSE volume END AS volume,
       make_timestamp(close_time * 1000) AS close_time,
       TRY_CAST(trim(quote_asset_volume) AS DOUBLE) AS quote_asset_volume,
       number_of_trades,
       TRY_CAST(trim(taker_buy_base_volume) AS DOUBLE) AS taker_buy_base_volume,
       TRY_CAST(trim(taker_buy_quote_volume) AS DOUBLE) AS taker_buy_quote_volume,
       page_id, timezone('UTC', landed_at) AS landed_at
FROM klines
"""

ORDERED_BARS = f"""
WITH {_BARS}
SELECT symbol, interval, open_time, open, high, low, close, volume,
       CAST(row_number() OVER (PARTITION BY symbol, interval ORDER BY open_time) - 1 AS BIGINT) AS row_no
FROM bars
"""

MEDIAN_PRICES = f"""
WITH {_BARS}
SELECT symbol, interval, open_time, (high + low) / 2.0 AS median_price FROM bars
"""

BAR_OFFSETS = f"""
WITH {_BARS}
SELECT symbol, interval, open_time,
       lag(close) OVER w AS prev_close,
       lead(open) OVER w AS next_open,
       lead(open_time) OVER w AS next_open_time
FROM bars
WINDOW w AS (PARTITION BY symbol, interval ORDER BY open_time)
"""

RECENT_200_BARS = f"""
WITH {_BARS}
SELECT * FROM (
  SELECT symbol, interval, open_time, open, high, low, close, volume,
         CAST(row_number() OVER (PARTITION BY symbol, interval ORDER BY open_time DESC) AS BIGINT) AS recency
  FROM bars
) WHERE recency <= 200
"""

LAST_30_DAYS = f"""
WITH {_BARS}
SELECT symbol, interval, open_time, open, high, low, close, volume FROM bars
WHERE open_time BETWEEN TIMESTAMP '2025-05-31 00:00:00' AND TIMESTAMP '2025-06-30 00:00:00'
"""


def _sma(n: int, alias: str) -> str:
    # Exact decimal window sum; a window of n equal closes gives exactly that close.
    frame = f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW"
    return f"""CASE WHEN count(close) OVER (w {frame}) = {n} THEN
         CASE WHEN max(close) OVER (w {frame}) = min(close) OVER (w {frame}) THEN close
              ELSE CAST(sum(TRY_CAST(close AS DECIMAL(20,8))) OVER (w {frame}) AS DOUBLE) / {n} END
       END AS {alias}"""


def _sum_dec(n: int, alias: str) -> str:
    frame = f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW"
    return f"""CASE WHEN count(close) OVER (w {frame}) = {n}
            THEN sum(TRY_CAST(close AS DECIMAL(20,8))) OVER (w {frame}) END AS {alias}"""


SMA_20_50 = f"""
WITH {_BARS}
SELECT symbol, interval, open_time, close, {_sma(20, "sma_20")}, {_sma(50, "sma_50")}
FROM bars
WINDOW w AS (PARTITION BY symbol, interval ORDER BY open_time)
"""

TRUE_RANGES = f"""
WITH {_BARS}
SELECT symbol, interval, open_time,
       greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) AS true_range
FROM bars
WINDOW w AS (PARTITION BY symbol, interval ORDER BY open_time)
"""


def _lag_sum(col: str, n: int) -> str:
    terms = [f"lag({col}, {k}) OVER w" if k else col for k in range(n - 1, -1, -1)]
    out = terms[0]
    for t in terms[1:]:
        out = f"({out} + {t})"
    return out


ATR_14 = f"""
WITH {_BARS},
tr AS (
  SELECT symbol, interval, open_time,
         greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) AS true_range
  FROM bars
  WINDOW w AS (PARTITION BY symbol, interval ORDER BY open_time)
)
SELECT symbol, interval, open_time, true_range, {_lag_sum("true_range", 14)} / 14.0 AS atr_14
FROM tr
WINDOW w AS (PARTITION BY symbol, interval ORDER BY open_time)
"""

BREAKOUT_20 = f"""
WITH {_BARS},
lv AS (
  SELECT symbol, interval, open_time, close,
         CASE WHEN count(high) OVER p = 20 AND count(low) OVER p = 20 THEN max(high) OVER p END AS upper,
         CASE WHEN count(high) OVER p = 20 AND count(low) OVER p = 20 THEN min(low) OVER p END AS lower
  FROM bars
  WINDOW p AS (PARTITION BY symbol, interval ORDER BY open_time ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, interval, open_time, upper, lower,
       coalesce(close > upper, false) AS breakout_up, coalesce(close < lower, false) AS breakout_down
FROM lv
"""

HOURLY_FROM_FINE_BARS = f"""
WITH {_BARS}
SELECT symbol, interval AS source_interval, date_trunc('hour', open_time) AS open_time,
       arg_min_null(open, open_time) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, open_time) AS close, CAST(sum(TRY_CAST(volume AS DECIMAL(20,8))) AS DOUBLE) AS volume,
       CAST(count(*) AS BIGINT) AS bar_count
FROM bars WHERE interval IN ('1m', '5m', '15m')
GROUP BY 1, 2, 3
"""

BAR_GAPS = """
WITH t AS (SELECT DISTINCT symbol, interval, open_time FROM klines),
len AS (
  SELECT *, CASE interval WHEN '1m' THEN 60000 WHEN '5m' THEN 300000 WHEN '15m' THEN 900000
                          WHEN '1h' THEN 3600000 WHEN '4h' THEN 14400000 WHEN '1d' THEN 86400000 END AS step,
         lead(open_time) OVER (PARTITION BY symbol, interval ORDER BY open_time) AS nxt
  FROM t
)
SELECT symbol, interval, make_timestamp(open_time * 1000) AS gap_after, make_timestamp(nxt * 1000) AS gap_before,
       CAST((nxt - open_time) // step - 1 AS BIGINT) AS missing_bars
FROM len WHERE nxt IS NOT NULL AND nxt - open_time > step
"""

DUPLICATE_BAR_CONFLICTS = """
SELECT symbol, interval, make_timestamp(open_time * 1000) AS open_time,
       CAST(count(DISTINCT (open, high, low, close, volume)) AS BIGINT) AS versions,
       CAST(count(DISTINCT page_id) AS BIGINT) AS landings,
       timezone('UTC', min(landed_at)) AS first_landed_at, timezone('UTC', max(landed_at)) AS last_landed_at,
       CASE WHEN NOT isfinite(arg_min_null(close, (landed_at, page_id))) AND NOT isinf(arg_min_null(close, (landed_at, page_id))) THEN NULL
            ELSE arg_min_null(close, (landed_at, page_id)) END AS first_close,
       CASE WHEN NOT isfinite(arg_max_null(close, (landed_at, page_id))) AND NOT isinf(arg_max_null(close, (landed_at, page_id))) THEN NULL
            ELSE arg_max_null(close, (landed_at, page_id)) END AS final_close
FROM klines
GROUP BY symbol, interval, open_time
HAVING count(DISTINCT (open, high, low, close, volume)) > 1
"""

CURRENT_POSITIONS = """
SELECT symbol, position_id, active, qty, entry_price, timezone('UTC', entry_time) AS entry_time,
       CASE WHEN NOT isfinite(stop_loss) AND NOT isinf(stop_loss) THEN NULL ELSE stop_loss END AS stop_loss,
       CASE WHEN NOT isfinite(take_profit) AND NOT isinf(take_profit) THEN NULL ELSE take_profit END AS take_profit,
       timezone('UTC', updated_at) AS updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC, update_id DESC) AS r
  FROM position_updates
) WHERE r = 1
"""

_SMA_10_50_SIGNALS = f"""
sig0 AS (
  SELECT symbol, interval, open_time, open, close,
         {_sma(10, "sma_fast")}, {_sma(50, "sma_slow")},
         {_sum_dec(10, "s_fast")}, {_sum_dec(50, "s_slow")},
         lead(open) OVER w AS next_open
  FROM src
  WINDOW w AS (PARTITION BY symbol, interval ORDER BY open_time)
),
sig1 AS (
  SELECT *, sign(s_fast * CAST(50 AS DECIMAL(4,0)) - s_slow * CAST(10 AS DECIMAL(4,0))) AS d FROM sig0
),
sig AS (
  SELECT *,
         coalesce(lag(d) OVER w <= 0 AND d > 0, false) AS signal_long,
         coalesce(lag(d) OVER w >= 0 AND d < 0, false) AS signal_exit
  FROM sig1
  WINDOW w AS (PARTITION BY symbol, interval ORDER BY open_time)
)"""

SMA_10_50_CROSSOVERS = f"""
WITH {_BARS}, src AS (SELECT * FROM bars), {_SMA_10_50_SIGNALS}
SELECT symbol, interval, open_time, close, next_open, sma_fast, sma_slow, signal_long, signal_exit FROM sig
"""

LAST_CLOSED_SMA_10_50 = f"""
WITH {_BARS}, src AS (SELECT * FROM bars), {_SMA_10_50_SIGNALS}
SELECT symbol, interval, open_time, close, signal_long, signal_exit FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, interval ORDER BY open_time DESC) AS r FROM sig
) WHERE r = 2
"""

# The long-only account in closed form: a latch for the holding state, a
# running product of trade growth factors for the cash, and the position size
# fixed at each buy. Fee 0.001 per side, initial equity 10,000.
_SMA_10_50_LEDGER = f"""
src AS (SELECT * FROM bars WHERE close IS NOT NULL), {_SMA_10_50_SIGNALS},
l0 AS (
  SELECT *,
         lead(open_time) OVER w IS NOT NULL AS walked
  FROM sig
  WINDOW w AS (PARTITION BY symbol, interval ORDER BY open_time)
),
l1 AS (
  SELECT *,
         walked AND coalesce(next_open > 0, false) AND signal_long AS e,
         walked AND coalesce(next_open > 0, false) AND signal_exit AS x
  FROM l0
),
l2 AS (
  SELECT *,
         coalesce(last_value(CASE WHEN e THEN true WHEN x THEN false END IGNORE NULLS) OVER run, false) AS held,
         coalesce(last_value(CASE WHEN e THEN true WHEN x THEN false END IGNORE NULLS) OVER before, false)
           AS prev_held
  FROM l1
  WINDOW run AS (PARTITION BY symbol, interval ORDER BY open_time
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         before AS (PARTITION BY symbol, interval ORDER BY open_time
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
l3 AS (SELECT *, prev_held AND x AS sell, e AND (NOT prev_held OR x) AS buy FROM l2),
l4 AS (
  SELECT *,
         last_value(CASE WHEN buy THEN next_open END IGNORE NULLS) OVER before AS entry_px,
         last_value(CASE WHEN buy THEN open_time END IGNORE NULLS) OVER before AS entry_t
  FROM l3
  WINDOW before AS (PARTITION BY symbol, interval ORDER BY open_time
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
l5 AS (
  SELECT *,
         10000.0 * coalesce(product(CASE WHEN sell THEN (next_open * (1.0 - 0.001)) / (entry_px * (1.0 + 0.001)) END)
                              OVER run, 1.0) AS cash_level
  FROM l4
  WINDOW run AS (PARTITION BY symbol, interval ORDER BY open_time
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
l6 AS (
  SELECT *,
         last_value(CASE WHEN buy THEN cash_level / (next_open * (1.0 + 0.001)) END IGNORE NULLS) OVER run AS qty_ff,
         last_value(CASE WHEN buy THEN cash_level END IGNORE NULLS) OVER before AS entry_cash
  FROM l5
  WINDOW run AS (PARTITION BY symbol, interval ORDER BY open_time
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         before AS (PARTITION BY symbol, interval ORDER BY open_time
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
ledger AS (
  SELECT *, CASE WHEN held THEN qty_ff * close ELSE cash_level END AS equity FROM l6
)"""

SMA_10_50_EQUITY = f"""
WITH {_BARS}, {_SMA_10_50_LEDGER}
SELECT symbol, interval, open_time, round(equity, 6) AS equity FROM ledger WHERE walked
"""

SMA_10_50_TRADES = f"""
WITH {_BARS}, {_SMA_10_50_LEDGER}
SELECT symbol, interval, entry_t AS entry_time, open_time AS exit_time, entry_px AS entry_price,
       next_open AS exit_price, round(cash_level, 6) AS pnl,
       round((next_open * (1.0 - 0.001)) / (entry_px * (1.0 + 0.001)) - 1.0, 9) AS ret,
       round(cash_level - entry_cash, 6) AS profit
FROM ledger WHERE sell
"""

SMA_10_50_STATISTICS = f"""
WITH {_BARS}, {_SMA_10_50_LEDGER},
curve AS (
  SELECT symbol, interval, open_time, equity, sell,
         coalesce(equity / lag(equity) OVER w - 1.0, 0.0) AS ret,
         equity / max(equity) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1.0 AS dd
  FROM ledger WHERE walked
  WINDOW w AS (PARTITION BY symbol, interval ORDER BY open_time)
),
agg AS (
  SELECT symbol, interval, arg_max(equity, open_time) AS final_equity, min(dd) AS max_drawdown,
         avg(ret) AS m, stddev_pop(ret) AS sd, count_if(sell) AS num_trades
  FROM curve GROUP BY symbol, interval
)
SELECT symbol, interval, 10000.0 AS initial_equity, round(final_equity, 6) AS final_equity,
       round(final_equity / 10000.0 - 1.0, 9) AS total_return, round(max_drawdown, 9) AS max_drawdown,
       round(CASE WHEN sd > 0 THEN m / sd * sqrt(6048) ELSE 0.0 END, 9) AS sharpe_approx,
       CAST(num_trades AS BIGINT) AS num_trades
FROM agg
"""

__all__ = [
    "ATR_14",
    "BAR_GAPS",
    "BAR_OFFSETS",
    "BREAKOUT_20",
    "CURRENT_POSITIONS",
    "DUPLICATE_BAR_CONFLICTS",
    "HOURLY_FROM_FINE_BARS",
    "LAST_30_DAYS",
    "LAST_CLOSED_SMA_10_50",
    "MEDIAN_PRICES",
    "NORMALIZED_KLINES",
    "ORDERED_BARS",
    "RECENT_200_BARS",
    "SMA_10_50_CROSSOVERS",
    "SMA_10_50_EQUITY",
    "SMA_10_50_STATISTICS",
    "SMA_10_50_TRADES",
    "SMA_20_50",
    "TRUE_RANGES",
]
