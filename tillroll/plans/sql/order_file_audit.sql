-- Per landed orders file: lines, null and unusable ids and dates, repeated lines.
SELECT source_file,
       MIN(landed_at) AS landed_at,
       COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE OrderId IS NULL) AS null_ids,
       COUNT(*) FILTER (WHERE OrderId IS NOT NULL AND NOT coalesce(
           regexp_full_match(trim(OrderId), '[+-]?[0-9]+')
           AND TRY_CAST(trim(OrderId) AS INTEGER) IS NOT NULL, false)) AS bad_ids,
       COUNT(*) FILTER (WHERE Date IS NULL) AS null_dates,
       COUNT(*) FILTER (WHERE Date IS NOT NULL AND NOT coalesce(
           regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND TRY_STRPTIME(Date, '%Y-%m-%d') IS NOT NULL, false)) AS bad_dates,
       COUNT(*) - COUNT(DISTINCT line_no) AS repeated_lines
FROM order_files
GROUP BY source_file
