-- Per campaign: recipients reached at each stage, open and click rates, activity span.
WITH counted AS (
  SELECT emailCampaignId, recipient, type, created FROM email_events
  WHERE _corrupt_record IS NULL AND type IN ('SENT', 'DELIVERED', 'OPEN', 'CLICK')
    AND regexp_full_match(source_file, 'email_events/[^/]+/[^/]+/[^/]+/[^/]+/[^/]+\.jsonl')
),
timed AS (
  SELECT emailCampaignId, recipient, type,
    CASE
      WHEN regexp_full_match(created, '[0-9]{1,11}') THEN CAST(created AS BIGINT)
      WHEN regexp_full_match(created, '[0-9]{12,13}') THEN CAST(created AS BIGINT) // 1000
      WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN
        epoch_us(try_strptime(substr(created, 1, 10) || ' ' || substr(created, 12, 8), '%Y-%m-%d %H:%M:%S')) // 1000000
        - CASE WHEN regexp_matches(created, '[+-][0-9]{2}:[0-9]{2}$')
               THEN (CASE WHEN substr(created, -6, 1) = '-' THEN -1 ELSE 1 END)
                    * (CAST(substr(created, -5, 2) AS BIGINT) * 3600 + CAST(substr(created, -2, 2) AS BIGINT) * 60)
               ELSE 0 END
    END AS ts
  FROM counted
),
summary AS (
  SELECT emailCampaignId, recipient,
    max(CASE WHEN type = 'SENT' THEN ts END) AS sent_last, min(CASE WHEN type = 'SENT' THEN ts END) AS sent_first,
    max(CASE WHEN type = 'DELIVERED' THEN ts END) AS delivered_last, min(CASE WHEN type = 'DELIVERED' THEN ts END) AS delivered_first,
    max(CASE WHEN type = 'OPEN' THEN ts END) AS open_last, min(CASE WHEN type = 'OPEN' THEN ts END) AS open_first,
    max(CASE WHEN type = 'CLICK' THEN ts END) AS click_last, min(CASE WHEN type = 'CLICK' THEN ts END) AS click_first
  FROM timed GROUP BY emailCampaignId, recipient
)
SELECT emailCampaignId, count(*) AS recipients, count(sent_first) AS sent, count(delivered_first) AS delivered,
  count(open_first) AS opened, count(click_first) AS clicked,
  CASE WHEN count(sent_first) > 0 THEN count(open_first) / count(sent_first) END AS open_rate,
  CASE WHEN count(sent_first) > 0 THEN count(click_first) / count(sent_first) END AS click_rate,
  min(sent_first) AS first_sent_seconds,
  greatest(max(sent_last), max(delivered_last), max(open_last), max(click_last)) AS last_activity_seconds
FROM summary GROUP BY emailCampaignId
