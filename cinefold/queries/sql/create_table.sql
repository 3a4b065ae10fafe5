-- uses: clean_metadata
SELECT * FROM clean_metadata
