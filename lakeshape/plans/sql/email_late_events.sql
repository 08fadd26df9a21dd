-- Counted events filed in a later day folder than the UTC day they happened.
SELECT DISTINCT ON (source_file, line_no) source_file, line_no, emailCampaignId, recipient, type, created_seconds,
  folder_date, CAST(date_diff('day', CAST(make_timestamp(created_seconds * 1000000) AS DATE), folder_date) AS INTEGER) AS days_late
FROM (SELECT *, CASE
      WHEN regexp_full_match(created, '[0-9]{1,11}') THEN CAST(created AS BIGINT)
      WHEN regexp_full_match(created, '[0-9]{12,13}') THEN CAST(created AS BIGINT) // 1000
      WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN
        epoch_us(try_strptime(substr(created, 1, 10) || ' ' || substr(created, 12, 8), '%Y-%m-%d %H:%M:%S')) // 1000000
        - CASE WHEN regexp_matches(created, '[+-][0-9]{2}:[0-9]{2}$')
               THEN (CASE WHEN substr(created, -6, 1) = '-' THEN -1 ELSE 1 END)
                    * (CAST(substr(created, -5, 2) AS BIGINT) * 3600 + CAST(substr(created, -2, 2) AS BIGINT) * 60)
               ELSE 0 END
    END AS created_seconds,
        CAST(replace(substr(source_file, 14, 10), '/', '-') AS DATE) AS folder_date
      FROM (SELECT * FROM email_events
  WHERE _corrupt_record IS NULL
    AND type IN ('SENT', 'DELIVERED', 'OPEN', 'CLICK')
    AND regexp_full_match(source_file, 'email_events/[^/]+/[^/]+/[^/]+/[^/]+/[^/]+\.jsonl')) c) t
WHERE created_seconds IS NOT NULL
  AND date_diff('day', CAST(make_timestamp(created_seconds * 1000000) AS DATE), folder_date) >= 1
