SELECT * FROM daily_indicators WHERE COLUMNS(*) IS NOT NULL
