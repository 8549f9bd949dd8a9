SELECT symbol, ts, signal, regime_label
FROM signals
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY issued_at DESC) = 1
