SELECT run_id, b.*
FROM resolve_run_configs JOIN clean_bars b ON symbol = ticker AND ts >= start_date AND ts < end_date
