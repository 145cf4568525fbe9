-- Every submitted amount text that is a number, with its value if decimal(18,4) holds it exactly.
WITH texts AS (
    SELECT txn_amount AS text FROM card_feed
    UNION SELECT amount FROM transfer_feed
    UNION SELECT pay_amount FROM bill_feed
    UNION SELECT amount FROM event_records
), numbers AS (
    SELECT text,
           regexp_extract(text, '^ *[+-]?([0-9]*)', 1) AS whole,
           rtrim(whole || regexp_extract(text, '\.([0-9]*)', 1), '0') AS digits,
           coalesce(try_cast(regexp_extract(text, '[eE]([+-]?[0-9]+)', 1) AS DOUBLE), 0) AS exponent,
           exponent + length(whole) - length(digits) AS last_place
    FROM texts
    WHERE regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
)
SELECT text,
       CASE WHEN digits = '' THEN 0::DECIMAL(18, 4)
            WHEN last_place >= -4 AND length(ltrim(digits, '0')) + last_place <= 14
            THEN try_cast(trim(text) AS DECIMAL(18, 4))
       END AS value
FROM numbers
