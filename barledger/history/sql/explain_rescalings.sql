WITH horizons AS (
    SELECT ticker, process_date, 0.005 / median(close::DOUBLE) AS rounding,
           greatest(max(date)::DATE, TRY_CAST(process_date AS DATE) - 1) AS known
    FROM (${stored_closes})
    WHERE close > 0
    GROUP BY ticker, process_date
), actions AS (
    SELECT *, dividend / coalesce(lag(price IGNORE NULLS) OVER days, price) AS payout
    FROM (${daily_actions})
    WHERE day IS NOT NULL
    WINDOW days AS (PARTITION BY ticker ORDER BY day)
), expected AS (
    SELECT steps.ticker, steps.process_date AS previous_process_date, following, link AS ratio,
           0.002 + earlier.rounding + later.rounding AS slack,
           coalesce(product(split), 1) AS split_factor, count(dividend) AS dividends,
           coalesce(product(1 - payout), 1) AS lowest,
           coalesce(product(1 / (1 + payout)), 1) AS highest
    FROM (${snapshot_links}) AS steps
    JOIN horizons AS earlier USING (ticker, process_date)
    JOIN horizons AS later ON later.ticker = steps.ticker AND later.process_date = following
    LEFT JOIN actions
      ON actions.ticker = steps.ticker AND day > earlier.known AND day <= later.known
    WHERE abs(link - 1) > 0.002
    GROUP BY ALL
)
SELECT ticker, previous_process_date, following AS process_date, ratio, split_factor, dividends,
       CASE WHEN ratio * split_factor NOT BETWEEN lowest * (1 - slack) AND highest * (1 + slack)
                THEN 'unexplained'
            WHEN split_factor <> 1 THEN 'split'
            WHEN dividends > 0 THEN 'dividend'
            ELSE 'unexplained' END AS cause
FROM expected
