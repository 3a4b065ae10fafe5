-- uses: clean_wiki
UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM clean_wiki)
ON COLUMNS(*) INTO NAME column_name VALUE n_nulls
