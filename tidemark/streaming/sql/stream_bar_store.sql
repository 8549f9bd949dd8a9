SELECT b.*, fetched_at FROM clean_bars b JOIN current_deliveries USING (symbol, ts)
