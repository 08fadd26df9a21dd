-- Event rows of files no committed ingest run has read.
SELECT * FROM email_events WHERE source_file NOT IN (SELECT DISTINCT unnest(files) AS f FROM job_runs WHERE job_name = 'email_events_ingest' AND status = 'SUCCEEDED')
