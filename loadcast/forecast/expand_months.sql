SELECT acct_prod_id, row_id, yr, mo
FROM $dated_contracts c JOIN $calendar_months m ON month_start BETWEEN start_month AND end_month
