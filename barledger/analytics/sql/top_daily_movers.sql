SELECT trade_day, if(difference > 0, 'gainer', 'loser') AS side,
       row_number() OVER (
           PARTITION BY trade_day, difference > 0
           ORDER BY abs(difference * 100)::HUGEINT * 10000000000000000000000
                    // (openn * 100)::HUGEINT DESC, ticker
       )::INT AS place,
       ticker, difference, move
FROM (${daily_bars})
WHERE difference <> 0
QUALIFY place <= 10
