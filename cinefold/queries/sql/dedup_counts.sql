-- uses: select_film_records
SELECT coalesce(sum(copies), 0)::BIGINT AS rows_before, count(*) AS rows_after FROM select_film_records
