-- Latest date in the price table.
SELECT max(date) AS max_date FROM equity_bars
