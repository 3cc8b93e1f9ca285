-- Files received more than 30 days after their last modification.
SELECT workbook_id, modification_time, received_at,
       CAST(floor(epoch_us(received_at - modification_time) / 86400000000.0) AS BIGINT) AS lag_days
FROM workbook_files
WHERE received_at IS NOT NULL AND received_at - modification_time > INTERVAL 30 DAY
