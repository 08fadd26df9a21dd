-- Account ids in more than one valid record: records and distinct versions.
WITH l AS (
  SELECT source_file, line_no, line, file_modified_at,
    coalesce(sum(length(line) - length(replace(line, '"', ''))) OVER (
      PARTITION BY source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS quotes_before
  FROM export_lines),
r AS (
  SELECT *, max(CASE WHEN quotes_before % 2 = 0 THEN line_no END) OVER (
      PARTITION BY source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_line
  FROM l),
recs AS (
  SELECT source_file, first_line AS line_no, string_agg(line, chr(10) ORDER BY line_no) AS record,
         any_value(file_modified_at) AS file_modified_at
  FROM r GROUP BY source_file, first_line),
parsed AS (
  SELECT *, list_transform(regexp_extract_all(',' || record, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1),
      lambda x: CASE WHEN x LIKE '"%' THEN replace(regexp_extract(x, '(?s)^"((?:[^"]|"")*)"', 1), '""', '"')
                                           || regexp_extract(x, '(?s)^"(?:[^"]|"")*"(.*)$', 1)
                     WHEN x = '' THEN NULL ELSE x END) AS fields
  FROM recs),
judged AS (
  SELECT *, CASE WHEN fields[1] = 'account_id' THEN 'header'
                 WHEN len(fields) <> 8 THEN 'field_count'
                 WHEN coalesce(fields[1], '') = '' THEN 'empty_key' END AS reason
  FROM parsed),
valid AS (
  SELECT nullif(fields[1], '') AS account_id, nullif(fields[2], '') AS email, nullif(fields[3], '') AS full_name, nullif(fields[4], '') AS country_code, nullif(fields[5], '') AS plan, nullif(fields[6], '') AS balance, nullif(fields[7], '') AS updated_at, nullif(fields[8], '') AS notes,
         source_file, line_no, file_modified_at
  FROM judged WHERE reason IS NULL)
SELECT account_id, count(*) AS records, count(DISTINCT (account_id, email, full_name, country_code, plan, balance, updated_at, notes)) AS versions FROM valid GROUP BY account_id HAVING count(*) >= 2
