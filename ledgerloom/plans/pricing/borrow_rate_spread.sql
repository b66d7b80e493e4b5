WITH benchmark AS (
    SELECT TRY_CAST(line_text[:10] AS DATE) AS benchmark_date,
           max_by(line_text[12:], line_id)::DOUBLE / 100 AS benchmark_rate
    FROM upload_lines
    WHERE file_name = 'Policy Rate.csv' AND regexp_full_match(line_text, '\d{4}-\d\d-\d\d,[-+]?(\d+\.?\d*|\.\d+)')
      AND benchmark_date IS NOT NULL
    GROUP BY ALL
)
SELECT pool_address, asset, date, annual_rate, benchmark_date, benchmark_rate, annual_rate - benchmark_rate AS spread
FROM ${daily_borrow_rates} ASOF LEFT JOIN benchmark ON date >= benchmark_date
WHERE annual_rate IS NOT NULL
