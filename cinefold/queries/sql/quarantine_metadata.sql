-- uses: checked_exports
SELECT
    row_no,
    CASE adult WHEN 'True' THEN 'adult' WHEN 'False' THEN 'bad_value' ELSE 'corrupt' END AS reason,
    problem[1] AS column_name,
    problem[2] AS raw_value
FROM checked_exports
WHERE row_no IS NOT NULL AND problem IS NOT NULL
