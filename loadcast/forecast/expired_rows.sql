SELECT * FROM forecast_history
WHERE regexp_full_match(left(snapshot_name, 24), 'forecast_snapshot_[0-9]{6}')
    AND substr(snapshot_name, 23, 2) BETWEEN '01' AND '12'
    AND substr(snapshot_name, 19, 6) < '201603'
