-- Stored summary collapsed to one row per key; label recomputed.
WITH stacked AS (SELECT emailCampaignId, recipient, SENT_latest_event_timestamp, SENT_earliest_event_timestamp, DELIVERED_latest_event_timestamp, DELIVERED_earliest_event_timestamp, OPEN_latest_event_timestamp, OPEN_earliest_event_timestamp, CLICK_latest_event_timestamp, CLICK_earliest_event_timestamp FROM email_summary_state),
merged AS (SELECT emailCampaignId, recipient,
    max(SENT_latest_event_timestamp) AS SENT_latest_event_timestamp,
    min(SENT_earliest_event_timestamp) AS SENT_earliest_event_timestamp,
    max(DELIVERED_latest_event_timestamp) AS DELIVERED_latest_event_timestamp,
    min(DELIVERED_earliest_event_timestamp) AS DELIVERED_earliest_event_timestamp,
    max(OPEN_latest_event_timestamp) AS OPEN_latest_event_timestamp,
    min(OPEN_earliest_event_timestamp) AS OPEN_earliest_event_timestamp,
    max(CLICK_latest_event_timestamp) AS CLICK_latest_event_timestamp,
    min(CLICK_earliest_event_timestamp) AS CLICK_earliest_event_timestamp
  FROM stacked GROUP BY emailCampaignId, recipient)
SELECT *, strftime(make_timestamp(SENT_earliest_event_timestamp * 1000000), '%Y %m %d') AS earliest_sent_date FROM merged
