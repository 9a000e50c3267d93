-- uses: classified_records
SELECT feed, file_name, accepted,
       count(*) FILTER (status = 'good') AS good_records,
       count(*) FILTER (status = 'blank') AS blank_records,
       count(*) FILTER (status = 'malformed') AS malformed_records,
       count(*) FILTER (status = 'refused') AS refused_records
FROM classified_records GROUP BY ALL
