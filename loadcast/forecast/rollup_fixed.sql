SELECT * EXCLUDE (pricing, acct_prod_id) FROM $hedged_load WHERE pricing = 'fixed'
