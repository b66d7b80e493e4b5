-- Unbounded integers only add, so each word is summed up from the powers of two of its set bits.
WITH RECURSIVE powers(place, worth) AS (
    SELECT 255, 1::BIGNUM UNION ALL SELECT place - 1, worth + worth FROM powers WHERE place > 0
), events AS (
    SELECT date, keys[3] AS collateral_token, keys[4] AS debt_token, padded[1] AS deposit, padded[7] AS borrowing
    FROM ${lending_log}
), numbers AS (
    SELECT word, sum(if(get_bit(unhex(word)::BIT, place) = 1, worth, 0::BIGNUM)) AS number
    FROM (SELECT DISTINCT unnest([deposit, borrowing]) AS word FROM events), powers
    WHERE word IS NOT NULL
    GROUP BY word
)
SELECT date, collateral_token, debt_token, count(*) AS events, sum(deposits.number)::TEXT AS deposited,
       sum(borrowings.number)::TEXT AS borrowed, max(deposits.number)::TEXT AS largest_deposit
FROM events
LEFT JOIN numbers deposits ON deposits.word = deposit
LEFT JOIN numbers borrowings ON borrowings.word = borrowing
GROUP BY ALL
