-- uses: parsed_lines, ingest_trip_files
SELECT file_name,
       count(*) FILTER (line_no <> 1) AS data_lines,
       count(*) FILTER (line_no <> 1 AND NOT readable) AS rejected_lines,
       max(missing_columns)::INT AS missing_columns,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
       count(*) FILTER (
           strftime(tpep_pickup_datetime, '%Y-%m')
           <> nullif(regexp_extract(file_name, '(\d{4}-(0[1-9]|1[0-2]))\.csv$', 1), '')
       ) AS misfiled_lines
FROM parsed_lines LEFT JOIN ingest_trip_files USING (file_name, line_no)
GROUP BY ALL
