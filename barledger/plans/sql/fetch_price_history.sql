SELECT extract_id, ticker,
       numbers[list_position(header, 'open')]::DOUBLE AS open,
       numbers[list_position(header, 'high')]::DOUBLE AS high,
       numbers[list_position(header, 'low')]::DOUBLE AS low,
       numbers[list_position(header, 'close')]::DOUBLE AS close,
       times[list_position(header, 'date')] AS date
FROM (${extract_cells})
WHERE ticker IN (SELECT ticker FROM tickers)
  AND list_sort([name FOR name IN header IF name IN ('open', 'high', 'low', 'close', 'date')])
      = ['close', 'date', 'high', 'low', 'open']
  AND make_timestamp(epoch_us(date))::DATE BETWEEN '2022-07-29' AND '2023-07-28'
