-- Event rows with created parsed into whole epoch seconds.
SELECT source_file, line_no, emailCampaignId, recipient, type, created, CASE
      WHEN regexp_full_match(created, '[0-9]{1,11}') THEN CAST(created AS BIGINT)
      WHEN regexp_full_match(created, '[0-9]{12,13}') THEN CAST(created AS BIGINT) // 1000
      WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN
        epoch_us(try_strptime(substr(created, 1, 10) || ' ' || substr(created, 12, 8), '%Y-%m-%d %H:%M:%S')) // 1000000
        - CASE WHEN regexp_matches(created, '[+-][0-9]{2}:[0-9]{2}$')
               THEN (CASE WHEN substr(created, -6, 1) = '-' THEN -1 ELSE 1 END)
                    * (CAST(substr(created, -5, 2) AS BIGINT) * 3600 + CAST(substr(created, -2, 2) AS BIGINT) * 60)
               ELSE 0 END
    END AS created_timestamp FROM email_events
