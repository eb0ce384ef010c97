SELECT acct_prod_id, offercode, yr, mo,
    sum(tot_usg) AS tot_usg, sum(on_pk_usg) AS on_pk_usg, sum(off_pk_usg) AS off_pk_usg,
    sum(pk_demand) AS pk_demand, sum(net_plc) AS net_plc, sum(cap_plc) AS cap_plc,
    pow(retention, months_of_churn) AS hedge_scale
FROM $recomputed_usage
GROUP BY ALL
