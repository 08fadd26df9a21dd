-- Rows per first-send day label.
SELECT earliest_sent_date, count(*) AS rows FROM email_summary_state GROUP BY earliest_sent_date
