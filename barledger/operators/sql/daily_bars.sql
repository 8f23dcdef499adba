SELECT ticker, date::DATE AS trade_day, openn, high, low, close, difference,
       (difference * 100)::BIGINT / (openn * 100)::BIGINT AS move
FROM price_snapshots
WHERE COLUMNS(*) IS NOT NULL AND least(openn, high, low, close) > 0
QUALIFY row_number() OVER (
    PARTITION BY ticker, date::DATE
    ORDER BY process_date DESC, close DESC, openn DESC, high DESC, low DESC, difference DESC
) = 1
