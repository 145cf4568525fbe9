-- Every submitted ISO 8601 text of the accepted form, with its instant if the date exists.
WITH texts AS (
    SELECT txn_timestamp AS text FROM card_feed
    UNION SELECT event_timestamp FROM event_records
), parts AS (
    SELECT text,
           regexp_replace(text, '(Z|[+-]\d\d:\d\d)$', '') AS wall_clock,
           coalesce(nullif(regexp_extract(text, '[+-]\d\d:\d\d$'), ''), '+00:00') AS shift,
           (shift[1] || '1')::INT * (shift[2:3]::INT * 60 + shift[5:6]::INT) AS minutes_ahead
    FROM texts
    WHERE text NOT LIKE '0000%' AND regexp_full_match(
        text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
)
SELECT text, (try_cast(wall_clock AS TIMESTAMP) - to_minutes(minutes_ahead))::TIMESTAMPTZ AS instant
FROM parts
