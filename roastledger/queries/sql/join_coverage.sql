-- uses: analysed_lines, sales_fact, unmatched_transactions
SELECT *, 100 * matched_rows / nullif(total_lines, 0) AS percent_matched
FROM (
    SELECT (SELECT count(*) FROM analysed_lines) AS total_lines,
           (SELECT count(*) FROM sales_fact) AS matched_rows,
           (SELECT count(*) FROM unmatched_transactions) AS unmatched_lines
)
