-- uses: sku_key_match
WITH firsts AS (
    SELECT min(sku_row_id) AS first_row_id, sku_index, count(*) AS sku_rows
    FROM sku_key_match WHERE NOT documented GROUP BY sku_index
), named AS (
    SELECT f.*, coalesce(s.item_name, 'Unknown') AS item_name
    FROM firsts f JOIN sku_list s ON s.row_id = f.first_row_id
)
SELECT *, split_part(item_name, ' ', 1) AS first_word,
       CASE WHEN first_word IN ('Brazil', 'Burundi', 'Colombia', 'Congo', 'Ecuador', 'Ethiopia',
                                'Guatemala', 'Haiti', 'Kenya', 'Madagascar', 'Mexico', 'Nepal',
                                'Nicaragua', 'Panama', 'Rwanda', 'Tanzania', 'Thailand', 'Uganda')
                THEN first_word
            WHEN first_word = 'Costa' THEN 'Costa Rica'
            WHEN first_word = 'Ethiopian' THEN 'Ethiopia'
            WHEN first_word = 'Mexican' THEN 'Mexico'
            WHEN first_word = 'Nyampinga' THEN 'Rwanda'
            ELSE 'Unknown' END AS origin,
       CASE WHEN origin = 'Unknown' THEN 'Blend' ELSE 'Single' END AS blend
FROM named
