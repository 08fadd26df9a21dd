-- Event rows with exact copies removed.
SELECT DISTINCT * FROM email_events
