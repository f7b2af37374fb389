-- The cleaned rows with a positive, finite salary.
-- uses: cleaned
SELECT * FROM cleaned WHERE average_salary > 0 AND isfinite(average_salary)
