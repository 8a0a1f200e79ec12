-- with: feeder_records
SELECT table_name, record_id, month, count(*) AS row_count, count(DISTINCT received_at) AS versions
FROM feeder_records
WHERE table_name <> 'customer_master'
GROUP BY ALL
HAVING row_count > 1
