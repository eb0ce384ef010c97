SELECT * FROM forecast_history WHERE regexp_full_match(snapshot_name, 'forecast_snapshot_[0-9]{14}')
