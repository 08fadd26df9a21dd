-- First-send epoch seconds of the stored summary as a yyyy MM dd UTC label.
SELECT emailCampaignId, recipient, SENT_earliest_event_timestamp, strftime(make_timestamp(SENT_earliest_event_timestamp * 1000000), '%Y %m %d') AS sent_day FROM email_summary_state
