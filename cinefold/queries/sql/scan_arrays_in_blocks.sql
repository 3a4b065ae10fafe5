-- uses: scan_json_records
SELECT * FROM scan_json_records
