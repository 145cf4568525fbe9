SELECT *, event_timestamp::DATE AS event_date, amount::DOUBLE AS amt
FROM payment_events
WHERE source_system IN ('cards', 'transfers') AND currency IN ('SAR', 'USD')
  AND event_date BETWEEN DATE '2025-04-05' AND DATE '2025-05-20' AND amount BETWEEN 5 AND 2000
