WITH numbered AS (SELECT row_number() OVER (ORDER BY pos) - 1 AS place, pos, rec FROM wiki_records)
SELECT 'head' AS section, * FROM numbered WHERE place < 5
UNION ALL
SELECT 'tail', * FROM numbered WHERE place >= (SELECT count(*) - 5 FROM wiki_records)
UNION ALL
SELECT 'slice', * FROM numbered WHERE place BETWEEN 3600 AND 3604
