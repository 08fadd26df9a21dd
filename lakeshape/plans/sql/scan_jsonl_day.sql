-- Event lines of the 2024-02-29 folder.
SELECT * FROM email_events WHERE regexp_full_match(source_file, 'email_events/2024/02/29/[^/]+/[^/]+\.jsonl')
