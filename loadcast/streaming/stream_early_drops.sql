SELECT DISTINCT acct_prod_id, s.date_provisioned AS signed_at, n.date_provisioned AS noticed_at, n.dropdate
FROM enrollments s JOIN enrollments n USING (acct_prod_id)
WHERE s.dropdate = TIMESTAMP '2099-12-31' AND n.dropdate < s.dropdate AND n.dropdate < n.enddate
    AND n.date_provisioned BETWEEN s.date_provisioned AND s.date_provisioned + INTERVAL 1440 HOURS
