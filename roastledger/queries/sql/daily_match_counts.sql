-- uses: analysed_lines, unmatched_transactions
SELECT l.created_at::DATE AS sale_date, count(*) - count(u.row_id) AS matched_lines,
       count(u.row_id) AS unmatched_lines
FROM analysed_lines l LEFT JOIN unmatched_transactions u ON u.row_id = l.row_id
GROUP BY ALL
