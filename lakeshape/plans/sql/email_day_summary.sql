-- Summary (10 columns) of the events filed in the 2024-02-29 folder.
SELECT emailCampaignId, recipient,
    max(CASE WHEN type = 'SENT' THEN ts END) AS SENT_latest_event_timestamp,
    min(CASE WHEN type = 'SENT' THEN ts END) AS SENT_earliest_event_timestamp,
    max(CASE WHEN type = 'DELIVERED' THEN ts END) AS DELIVERED_latest_event_timestamp,
    min(CASE WHEN type = 'DELIVERED' THEN ts END) AS DELIVERED_earliest_event_timestamp,
    max(CASE WHEN type = 'OPEN' THEN ts END) AS OPEN_latest_event_timestamp,
    min(CASE WHEN type = 'OPEN' THEN ts END) AS OPEN_earliest_event_timestamp,
    max(CASE WHEN type = 'CLICK' THEN ts END) AS CLICK_latest_event_timestamp,
    min(CASE WHEN type = 'CLICK' THEN ts END) AS CLICK_earliest_event_timestamp
  FROM (SELECT emailCampaignId, recipient, type, CASE
      WHEN regexp_full_match(created, '[0-9]{1,11}') THEN CAST(created AS BIGINT)
      WHEN regexp_full_match(created, '[0-9]{12,13}') THEN CAST(created AS BIGINT) // 1000
      WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN
        epoch_us(try_strptime(substr(created, 1, 10) || ' ' || substr(created, 12, 8), '%Y-%m-%d %H:%M:%S')) // 1000000
        - CASE WHEN regexp_matches(created, '[+-][0-9]{2}:[0-9]{2}$')
               THEN (CASE WHEN substr(created, -6, 1) = '-' THEN -1 ELSE 1 END)
                    * (CAST(substr(created, -5, 2) AS BIGINT) * 3600 + CAST(substr(created, -2, 2) AS BIGINT) * 60)
               ELSE 0 END
    END AS ts
        FROM (SELECT * FROM email_events
  WHERE _corrupt_record IS NULL
    AND type IN ('SENT', 'DELIVERED', 'OPEN', 'CLICK')
    AND regexp_full_match(source_file, 'email_events/[^/]+/[^/]+/[^/]+/[^/]+/[^/]+\.jsonl')) c WHERE regexp_full_match(source_file, 'email_events/2024/02/29/[^/]+/[^/]+\.jsonl')) t
  GROUP BY emailCampaignId, recipient
