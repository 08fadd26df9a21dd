-- The stored summary, read back unchanged.
SELECT * FROM email_summary_state
