WITH names AS (
    SELECT 'ldc' AS kind, ldc AS name FROM utilities
    UNION SELECT 'campaign', campaign FROM campaigns
    UNION SELECT 'offer', offer FROM campaigns
), proper AS (
    SELECT *, upper(trim(name, ' ')) AS folded FROM names QUALIFY count(*) OVER (PARTITION BY kind, folded) = 1
)
SELECT e.* REPLACE (
    coalesce(u.name, ldc) AS ldc, coalesce(c.name, campaign) AS campaign, coalesce(o.name, offer) AS offer
)
FROM enrollments e
LEFT JOIN proper u ON u.kind = 'ldc' AND u.folded = upper(trim(ldc, ' '))
LEFT JOIN proper c ON c.kind = 'campaign' AND c.folded = upper(trim(campaign, ' '))
LEFT JOIN proper o ON o.kind = 'offer' AND o.folded = upper(trim(offer, ' '))
