-- Event lines with a problem and the first reason that applies.
SELECT DISTINCT source_file, line_no, CASE WHEN _corrupt_record IS NULL THEN event_id END AS event_id,
  CASE
    WHEN _corrupt_record IS NOT NULL THEN 'malformed'
    WHEN NOT regexp_full_match(source_file, 'email_events/[^/]+/[^/]+/[^/]+/[^/]+/[^/]+\.jsonl') THEN 'bad_path'
    WHEN type IS NULL OR type NOT IN ('SENT', 'DELIVERED', 'OPEN', 'CLICK') THEN 'untracked_type'
    WHEN emailCampaignId IS NULL OR recipient IS NULL THEN 'null_key'
    WHEN (CASE
      WHEN regexp_full_match(created, '[0-9]{1,11}') THEN CAST(created AS BIGINT)
      WHEN regexp_full_match(created, '[0-9]{12,13}') THEN CAST(created AS BIGINT) // 1000
      WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN
        epoch_us(try_strptime(substr(created, 1, 10) || ' ' || substr(created, 12, 8), '%Y-%m-%d %H:%M:%S')) // 1000000
        - CASE WHEN regexp_matches(created, '[+-][0-9]{2}:[0-9]{2}$')
               THEN (CASE WHEN substr(created, -6, 1) = '-' THEN -1 ELSE 1 END)
                    * (CAST(substr(created, -5, 2) AS BIGINT) * 3600 + CAST(substr(created, -2, 2) AS BIGINT) * 60)
               ELSE 0 END
    END) IS NULL THEN 'bad_created'
  END AS reason
FROM email_events
WHERE _corrupt_record IS NOT NULL
   OR NOT regexp_full_match(source_file, 'email_events/[^/]+/[^/]+/[^/]+/[^/]+/[^/]+\.jsonl')
   OR type IS NULL OR type NOT IN ('SENT', 'DELIVERED', 'OPEN', 'CLICK')
   OR emailCampaignId IS NULL OR recipient IS NULL
   OR (CASE
      WHEN regexp_full_match(created, '[0-9]{1,11}') THEN CAST(created AS BIGINT)
      WHEN regexp_full_match(created, '[0-9]{12,13}') THEN CAST(created AS BIGINT) // 1000
      WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN
        epoch_us(try_strptime(substr(created, 1, 10) || ' ' || substr(created, 12, 8), '%Y-%m-%d %H:%M:%S')) // 1000000
        - CASE WHEN regexp_matches(created, '[+-][0-9]{2}:[0-9]{2}$')
               THEN (CASE WHEN substr(created, -6, 1) = '-' THEN -1 ELSE 1 END)
                    * (CAST(substr(created, -5, 2) AS BIGINT) * 3600 + CAST(substr(created, -2, 2) AS BIGINT) * 60)
               ELSE 0 END
    END) IS NULL
