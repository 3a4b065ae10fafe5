-- uses: group_count
SELECT *
FROM group_count
PIVOT (
    max(count) FOR rating IN (
        0.5 AS "rating_0.5", 1.0 AS "rating_1.0", 1.5 AS "rating_1.5", 2.0 AS "rating_2.0",
        2.5 AS "rating_2.5", 3.0 AS "rating_3.0", 3.5 AS "rating_3.5", 4.0 AS "rating_4.0",
        4.5 AS "rating_4.5", 5.0 AS "rating_5.0"
    )
)
