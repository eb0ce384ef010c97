WITH replaced AS $list_replaced_offers
SELECT * FROM offers ANTI JOIN replaced USING (offercode)
UNION ALL
SELECT * REPLACE (1 AS reprice, TIMESTAMP '2016-06-27 18:30:00' AS date_modified)
FROM offers SEMI JOIN replaced USING (offercode)
