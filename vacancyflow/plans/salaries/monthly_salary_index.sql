-- uses: paid
WITH cells AS (
    SELECT make_date(year, month, 1) AS month_start, vacancy_name, region_name, experience, count(*) AS size,
           avg(average_salary) AS mean
    FROM paid GROUP BY ALL
), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY month_start) AS number FROM cells
), months AS (
    SELECT this.month_start, sum(this.size)::BIGINT AS row_count, count(earlier.size) AS matched_cells,
           coalesce(sum(earlier.size * this.mean) / sum(earlier.size * earlier.mean), 1) AS link
    FROM numbered AS this
    LEFT JOIN numbered AS earlier ON earlier.number = this.number - 1 AND earlier.vacancy_name = this.vacancy_name
        AND earlier.region_name = this.region_name AND earlier.experience = this.experience
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (ORDER BY month_start) AS salary_index FROM months
