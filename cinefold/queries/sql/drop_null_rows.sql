-- uses: clean_metadata
SELECT row_no, title, belongs_to_collection FROM clean_metadata WHERE belongs_to_collection IS NOT NULL
