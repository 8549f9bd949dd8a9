SELECT plan_id, symbol, ts, regime_label, confirmed_signal * if(isfinite(fraction), fraction, 0) + 0.0 AS size
FROM (SELECT *, unnest((SELECT list(DISTINCT plan_id) FROM allocation_plans)) AS plan_id FROM generate_positions)
LEFT JOIN allocation_plans USING (plan_id, regime_label)
