-- Event rows cut to campaign, recipient, type and created.
SELECT emailCampaignId, recipient, type, created FROM email_events
