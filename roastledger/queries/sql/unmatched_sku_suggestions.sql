WITH listed AS (
    SELECT sku, upper(trim(sku, ' ')) AS text, min(row_id) AS row_id
    FROM sku_list WHERE sku IS NOT NULL GROUP BY ALL
), unlisted AS (
    SELECT sku, upper(trim(sku, ' ')) AS text, count(*) AS line_count
    FROM transaction_lines WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM listed) GROUP BY ALL
), near AS (
    -- levenshtein counts bytes, so it only narrows the pairs; the edit is then checked by character.
    SELECT u.sku, l.sku AS listed_sku, l.row_id, u.text AS a, l.text AS b
    FROM unlisted u JOIN listed l
      ON abs(length(u.text) - length(l.text)) <= 1
     AND levenshtein(u.text, l.text) <= 1 + strlen(u.text || l.text) - length(u.text || l.text)
), nearest AS (
    SELECT *, (a <> b)::INT AS distance FROM near
    WHERE list_bool_or([
        left(a, i) = left(b, i) AND (a[i + 2:] = b[i + 2:] OR a[i + 1:] = b[i + 2:] OR a[i + 2:] = b[i + 1:])
        FOR i IN range(length(a) + 1)
    ])
    QUALIFY distance = min(distance) OVER (PARTITION BY sku)
)
SELECT u.sku, u.line_count, arg_min(n.listed_sku, n.row_id) AS suggested_sku,
       min(n.distance) AS distance, count(n.listed_sku) AS candidates
FROM unlisted u LEFT JOIN nearest n ON n.sku = u.sku
GROUP BY ALL
