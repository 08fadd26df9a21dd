-- Order lines that are not usable documents, with a reason.
SELECT source_file, _corrupt_record AS raw_line, CASE WHEN _corrupt_record IS NOT NULL THEN 'malformed' ELSE 'missing_id' END AS reason
FROM order_docs WHERE _corrupt_record IS NOT NULL OR id IS NULL
