-- Event rows of the four tracked types, exact match.
SELECT * FROM email_events WHERE type IN ('SENT', 'DELIVERED', 'OPEN', 'CLICK')
