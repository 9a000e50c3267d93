-- uses: good_records
SELECT row_id, customer_id,
       CASE WHEN regexp_full_match(created_at,
                     ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)? *')
                THEN try_cast(regexp_extract(created_at, '\d{4}-\d\d-\d\d([ T][\d:.]+)?') AS TIMESTAMP)
            WHEN regexp_full_match(created_at, ' *\d\d?/\d\d?/\d{4}( \d\d?:\d\d)? *')
                THEN try_strptime(trim(created_at), ['%m/%d/%Y %H:%M', '%m/%d/%Y'])
       END AS wall_time
FROM (
    SELECT row_id, field['customer_id'] AS customer_id, field['created_at'] AS created_at
    FROM good_records WHERE feed = 'customers'
)
