-- The stored summary, appended and read back unchanged.
SELECT * FROM email_summary_state
