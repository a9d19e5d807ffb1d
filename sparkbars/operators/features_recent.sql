-- Ten newest feature rows, date descending then ticker.
SELECT date, ticker, rsi_14, momentum_10d, vol_21d FROM feat_daily ORDER BY date DESC, ticker ASC LIMIT 10
