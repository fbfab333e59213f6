-- uses: master_data_load
SELECT * EXCLUDE (delivered_ts, delivery_id)
FROM (
    FROM titles
    UNION ALL BY NAME
    FROM title_deliveries
    WHERE delivery_id IN (
        SELECT delivery_id FROM master_data_load WHERE master = 'titles' AND status = 'loaded')
)
QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY delivered_ts DESC, delivery_id DESC) = 1
