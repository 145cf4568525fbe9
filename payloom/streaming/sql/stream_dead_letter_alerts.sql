-- uses: ingest/checked_lines
WITH hourly AS (
    SELECT source_system, date_trunc('hour', landed_at) AS hour_start, nullif(error_codes, '') AS codes
    FROM checked_lines
), top_codes AS (
    SELECT source_system, hour_start, code
    FROM (SELECT *, unnest(string_split(codes, ',')) AS code FROM hourly)
    GROUP BY source_system, hour_start, code
    QUALIFY row_number() OVER (PARTITION BY source_system, hour_start ORDER BY count(*) DESC, code) = 1
)
SELECT source_system, hour_start, count(*) AS total, count(codes) AS errors, code AS top_error_code,
       errors >= 5 AND 5 * errors >= total AS alert
FROM hourly LEFT JOIN top_codes USING (source_system, hour_start)
GROUP BY source_system, hour_start, code
