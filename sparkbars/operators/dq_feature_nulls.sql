-- Missing-value count per feature column.
SELECT CAST(sum(CASE WHEN rsi_14 IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_rsi,
       CAST(sum(CASE WHEN momentum_10d IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_mom,
       CAST(sum(CASE WHEN vol_21d IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_vol
FROM feat_daily
