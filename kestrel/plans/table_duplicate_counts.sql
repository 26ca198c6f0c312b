-- Rows, exact duplicate rows and duplicate natural keys of every raw table.
SELECT 'sensor_readings' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sensor_readings)) AS duplicate_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT machine_id, timestamp FROM sensor_readings)) AS duplicate_keys FROM sensor_readings
UNION ALL SELECT 'daily_sales', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_sales)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT store_id, sale_date FROM daily_sales)) FROM daily_sales
UNION ALL SELECT 'patient_admissions', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_admissions)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT patient_id, admission_date FROM patient_admissions)) FROM patient_admissions
UNION ALL SELECT 'posts', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM posts)),
       count(*) - (SELECT count(DISTINCT post_id) FROM posts) FROM posts
UNION ALL SELECT 'price_bars', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM price_bars)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT ticker, date FROM price_bars)) FROM price_bars
UNION ALL SELECT 'chat_events', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_events)),
       count(*) - (SELECT count(DISTINCT event_id) FROM chat_events) FROM chat_events
UNION ALL SELECT 'digit_images', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM digit_images)),
       count(*) - (SELECT count(DISTINCT image_id) FROM digit_images) FROM digit_images
UNION ALL SELECT 'scan_images', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scan_images)),
       count(*) - (SELECT count(DISTINCT image_id) FROM scan_images) FROM scan_images
UNION ALL SELECT 'scan_predictions', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scan_predictions)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT image_id, model FROM scan_predictions)) FROM scan_predictions
UNION ALL SELECT 'model_scores', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM model_scores)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT task, model, subject_id FROM model_scores)) FROM model_scores
