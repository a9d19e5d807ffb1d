-- Feature rows on the feature table's own latest date.
SELECT date, ticker, rsi_14, momentum_10d, vol_21d FROM feat_daily
WHERE date = (SELECT max(date) FROM feat_daily)
