-- uses: classified_records
WITH cleaned AS (
    SELECT *, [
        if(f IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, f) FOR f IN fields
    ] AS cells
    FROM classified_records WHERE status = 'good'
)
SELECT row_id, feed, file_name,
       map_from_entries([(n, cells[list_position(names, n)]) FOR n IN list_distinct(names)]) AS field
FROM cleaned
