-- uses: flat_rows AS records, derived
SELECT dump_date, id, salary_from, salary_to, currency, rate, average_salary, lenient_salary FROM derived
