-- uses: extract_duration_parts
SELECT
    pos,
    hour_part,
    minute_part,
    plain_minutes AS running_time,
    coalesce(plain_minutes, hour_part * 60 + coalesce(minute_part, 0)) AS full_minutes
FROM extract_duration_parts
