-- uses: format_tests
SELECT pos, field, raw_text, tested_text
FROM format_tests
GROUP BY pos, field, raw_text, tested_text
HAVING NOT bool_or(matched)
