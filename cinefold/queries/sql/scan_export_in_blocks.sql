SELECT list_filter(
    [COLUMNS(* EXCLUDE (row_no))],
    lambda text: text NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null')
)[1] AS "\0"
FROM film_metadata
