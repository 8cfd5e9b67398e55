-- Per-session rolling indicators over the clean bars (frames count rows).
WITH base AS (
    SELECT *,
           last_value(close IGNORE NULLS) OVER (PARTITION BY symbol, session ORDER BY bar_idx
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fc,
           coalesce(lag(close) OVER (PARTITION BY symbol, session ORDER BY bar_idx), close) AS p,
           CASE WHEN count(close) OVER w15 = 15 THEN avg(close) OVER w15 END AS roll_mean,
           nullif(CASE WHEN count(close) OVER w15 = 15 THEN stddev_pop(close) OVER w15 END, 0) AS std0,
           avg(volume) OVER w15 AS vol15
    FROM clean_bars
    WINDOW w15 AS (PARTITION BY symbol, session ORDER BY bar_idx ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)
), step2 AS (
    SELECT *,
           lag(fc) OVER (PARTITION BY symbol, session ORDER BY bar_idx) AS pfc,
           greatest(abs(high - low), abs(high - p), abs(low - p)) AS tr,
           greatest(abs(coalesce(
               last_value(std0 IGNORE NULLS) OVER (PARTITION BY symbol, session ORDER BY bar_idx
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               first_value(std0 IGNORE NULLS) OVER (PARTITION BY symbol, session ORDER BY bar_idx
                   ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
               1e-4::DOUBLE)), 1e-4::DOUBLE) AS roll_std
    FROM base
), step3 AS (
    SELECT *,
           coalesce(avg(tr) OVER (PARTITION BY symbol, session ORDER BY bar_idx
               ROWS BETWEEN 13 PRECEDING AND CURRENT ROW), 1e-4::DOUBLE) AS atr
    FROM step2
), step4 AS (
    SELECT *, CASE WHEN close IS NOT NULL AND close <> 0 THEN atr / close END AS vr
    FROM step3
)
SELECT symbol, session, bar_idx, ts, open, high, low, close, volume,
       coalesce(CASE WHEN pfc <> 0 THEN fc / pfc - 1 END, 0::DOUBLE) AS ret,
       roll_mean, roll_std, (close - roll_mean) / roll_std AS z, vol15, tr, atr,
       greatest(abs(coalesce(
           last_value(vr IGNORE NULLS) OVER (PARTITION BY symbol, session ORDER BY bar_idx
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(vr IGNORE NULLS) OVER (PARTITION BY symbol, session ORDER BY bar_idx
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
           1e-4::DOUBLE)), 1e-4::DOUBLE) AS volatility
FROM step4
