-- Event lines of .jsonl files exactly four folders below the root.
SELECT * FROM email_events WHERE regexp_full_match(source_file, 'email_events/[^/]+/[^/]+/[^/]+/[^/]+/[^/]+\.jsonl')
