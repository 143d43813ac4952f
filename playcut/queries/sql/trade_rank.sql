-- uses: trade_flows
WITH RECURSIVE traders AS (
    SELECT seller AS role FROM trade_flows UNION SELECT buyer FROM trade_flows
), shares AS (
    SELECT seller, buyer, n_deals / sum(n_deals) OVER (PARTITION BY seller) AS share FROM trade_flows
), scores (step, role, score) AS (
    SELECT 0, role, 1 / count(*) OVER () FROM traders
    UNION ALL
    SELECT step + 1, role,
        (0.15 + 0.85 * (1 - sum(coalesce(received, 0)) OVER ())) / count(*) OVER () + 0.85 * coalesce(received, 0)
    FROM scores
    LEFT JOIN (SELECT buyer, sum(score * share) AS received FROM scores JOIN shares ON seller = role GROUP BY buyer) ON buyer = role
    WHERE step < 20
)
SELECT role, score, (SELECT count(*) FROM trade_flows WHERE buyer = role) AS n_sellers FROM scores WHERE step = 20
