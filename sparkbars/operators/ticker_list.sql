-- Distinct non-NULL symbols, sorted.
SELECT DISTINCT symbol AS ticker FROM equity_bars WHERE symbol IS NOT NULL ORDER BY ticker
