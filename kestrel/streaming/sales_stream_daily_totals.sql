-- Per store and day: all submissions, sum of non-null revenue, latest submission time.
SELECT store_id, sale_date, count(*) AS n_entries, sum(sales) AS sales_total, max(submitted_at) AS last_submitted_at
FROM daily_sales GROUP BY store_id, sale_date
