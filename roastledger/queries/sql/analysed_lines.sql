-- uses: clean_transactions, date_window
SELECT c.* REPLACE (w.created_at AS created_at)
FROM clean_transactions c JOIN date_window w ON w.row_id = c.row_id
