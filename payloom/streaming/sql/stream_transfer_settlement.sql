WITH pending AS (
    SELECT transfer_id, min(landed_at) AS pending_at, pending_at + INTERVAL 24 HOUR AS deadline
    FROM transfer_feed
    WHERE state = 'PROCESSING' AND transfer_id <> ''
    GROUP BY transfer_id
)
SELECT p.transfer_id, pending_at, s.landed_at AS settled_at,
       CASE WHEN s.state IS NOT NULL THEN lower(s.state)
            WHEN (SELECT max(landed_at) FROM transfer_feed) > deadline THEN 'overdue'
            ELSE 'waiting' END AS outcome
FROM pending p
LEFT JOIN transfer_feed s ON s.transfer_id = p.transfer_id AND s.state IN ('COMPLETED', 'FAILED')
                         AND s.landed_at BETWEEN pending_at AND deadline
QUALIFY row_number() OVER (PARTITION BY p.transfer_id ORDER BY s.landed_at, s.row_id) = 1
