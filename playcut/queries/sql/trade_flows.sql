-- uses: sale_roles_intended, extract_fields
WITH deals AS (
    SELECT s.candidate::BIGINT::VARCHAR AS seller, b.candidate::BIGINT::VARCHAR AS buyer,
        coalesce(nullif(regexp_extract(params, 'Price=([0-9]{1,9})', 1), '')::BIGINT, 0) AS price
    FROM sale_roles_intended s JOIN sale_roles_intended b USING (line_id) JOIN extract_fields USING (line_id)
    WHERE s.pos = 0 AND b.pos = 1 AND ts_text IS NOT NULL
), flows AS MATERIALIZED (
    SELECT seller, buyer, count(*) AS n_deals, sum(price)::BIGINT AS total_price FROM deals GROUP BY seller, buyer
)
SELECT f.*, coalesce(back.n_deals, 0) AS n_back
FROM flows f LEFT JOIN flows back ON back.seller = f.buyer AND back.buyer = f.seller
WHERE f.seller <> f.buyer
