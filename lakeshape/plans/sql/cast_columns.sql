-- Event created text as a timestamp with microseconds.
SELECT source_file, line_no, created, CASE
      WHEN regexp_full_match(created, '[0-9]{1,11}') THEN to_timestamp(CAST(created AS BIGINT))
      WHEN regexp_full_match(created, '[0-9]{12,13}') THEN make_timestamp(CAST(created AS BIGINT) * 1000)
      WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN
        make_timestamp(epoch_us(try_strptime(substr(created, 1, 10) || ' ' || substr(created, 12, 8), '%Y-%m-%d %H:%M:%S'))
        - CASE WHEN regexp_matches(created, '[+-][0-9]{2}:[0-9]{2}$')
               THEN (CASE WHEN substr(created, -6, 1) = '-' THEN -1 ELSE 1 END)
                    * (CAST(substr(created, -5, 2) AS BIGINT) * 3600 + CAST(substr(created, -2, 2) AS BIGINT) * 60)
               ELSE 0 END * 1000000
        + CASE WHEN regexp_matches(created, '\.[0-9]+') THEN CAST(rpad(substr(regexp_extract(created, '\.([0-9]+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
    END AS created_ts FROM email_events
