-- First and last date per symbol (NULL symbol is one group).
SELECT symbol AS ticker, min(date) AS min_d, max(date) AS max_d FROM equity_bars GROUP BY symbol
