-- uses: master_data_load
SELECT * FROM subscriber_deliveries
WHERE delivery_id IN (
    SELECT delivery_id FROM master_data_load m WHERE master = 'subscribers' AND m.status = 'loaded')
