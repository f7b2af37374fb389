-- uses: normalize_salary
WITH offers AS (
    SELECT id, dump_date, max(average_salary) AS offer FROM normalize_salary
    WHERE id != '' AND average_salary > 0 AND isfinite(average_salary) GROUP BY ALL
)
SELECT id, dump_date, lag(dump_date) OVER life AS previous_date, lag(offer) OVER life AS old_salary,
       offer AS new_salary, offer / lag(offer) OVER life AS ratio
FROM offers
WINDOW life AS (PARTITION BY id ORDER BY dump_date)
QUALIFY abs(offer - old_salary) > 0.01
