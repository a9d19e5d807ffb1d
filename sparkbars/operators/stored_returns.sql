-- Every price row with the return that the fact table stores for its symbol and date.
SELECT b.date, b.symbol AS ticker, b.close, f.ret_1d
FROM equity_bars b LEFT JOIN fact_prices f ON b.symbol = f.symbol AND b.date = f.date
