WITH stored AS (
    SELECT * EXCLUDE (process_date) FROM price_snapshots
    WHERE ticker IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date
        ORDER BY process_date DESC NULLS LAST, close DESC NULLS LAST, openn DESC NULLS LAST,
                 high DESC NULLS LAST, low DESC NULLS LAST, difference DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT ticker, openn, high, low, close, date, difference FROM (${newest_landed_bars})
)
SELECT *, 'kept' AS action FROM stored ANTI JOIN changes USING (ticker, date)
UNION ALL
SELECT *, 'inserted' FROM changes ANTI JOIN stored USING (ticker, date)
UNION ALL
SELECT *, 'unchanged' FROM (FROM changes INTERSECT FROM stored)
UNION ALL
SELECT *, 'updated' FROM (FROM changes EXCEPT FROM stored) SEMI JOIN stored USING (ticker, date)
