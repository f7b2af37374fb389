-- uses: distinct_records AS records, derived
SELECT id, name, published_at, failed[1] AS reason, len(failed)::INT AS failed_checks FROM derived WHERE NOT kept
